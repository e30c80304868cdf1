"""Tests that stages shuffle wide rows only once and avoid shuffling unneeded rows."""

import pytest

from shelfward.operators import checks, parameters, relational, supply
from shelfward.queries import open_planner
from shelfward.sources.folders import staging
from shelfward.vocabulary import OFFER_KEY
from tests.builders import TODAY, values
from tests.plans import physical_plan, count_shuffled_rows, count_shuffles_with_column


@pytest.fixture
def planner(spark, messy_inputs, spark_settings):
    """Return a planner whose session forces shuffle joins to mimic large tables."""
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    return open_planner(spark, messy_inputs)


def test_enrich_shares_shuffles_once_unless_skewed_by_sku(planner, monkeypatch):
    shares = planner.inputs["offer_shares"]
    catalog = planner.inputs["offer_catalog"]
    shares = shares.union(shares.filter("source_row % 5 = 0"))
    windowed = parameters.enrich_shares(shares, catalog)
    assert count_shuffles_with_column(windowed, "sku_share") == 1
    monkeypatch.setattr(relational, "MAX_GROUP_ROWS", 1)
    joined = parameters.enrich_shares(shares, catalog)
    assert "Window" not in physical_plan(joined)
    assert windowed.dtypes == joined.dtypes and values(windowed) == values(joined)


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_unplannable_prefilter_avoids_shuffle_for_any_candidate_count(
    planner, monkeypatch, words
):
    monkeypatch.setattr(relational, "_FILTER_WORDS", words)
    shares = planner.inputs["offer_shares"]
    months = planner.forecast_months
    with staging(shares.sparkSession) as stage:
        candidates = parameters.prefilter_unplannable_settings(shares, months, stage)
        assert count_shuffles_with_column(candidates, "sku_share") == 0
        actual = values(parameters.unplannable_items(candidates, months))
    assert actual == values(parameters.unplannable_items(shares, months))


def test_catalog_duplicates_shuffles_only_duplicate_rows(spark, planner):
    catalog = spark.range(2_000).selectExpr(
        "id AS source_row",
        "string(NULL) AS shop_site",
        "string(greatest(id, 2)) AS msku",
        "md5(string(id)) AS fnsku",
    )
    duplicates = checks.catalog_duplicates(catalog)
    assert count_shuffled_rows(duplicates, "fnsku") == 3
    assert values(duplicates, "source_row") == [(0,), (1,), (2,)]


def test_bloom_prefilter_keeps_all_matching_rows_without_shuffle(spark, planner):
    df = spark.range(2_000).selectExpr("id", "nullif(string(id div 2), '0') AS key")
    filtered = relational.bloom_prefilter(
        df, df.filter("id < 6").select("key"), ["key"]
    )
    assert count_shuffles_with_column(filtered, "id") == 0
    assert values(filtered, "id") == [(2,), (3,), (4,), (5,)]


def test_inbound_totals_shuffles_once_unless_skewed_by_offer(planner, monkeypatch):
    movements = planner.movements.localCheckpoint()
    columns = (
        *OFFER_KEY,
        "arriving",
        "shipped",
        "string(sort_array(map_entries(arrivals)))",
    )
    totals = supply.inbound_totals(
        relational.repartition_unless_skewed(movements, OFFER_KEY), TODAY
    )
    assert count_shuffles_with_column(totals, "msku") == 1
    assert values(totals, *columns) == values(
        supply.inbound_totals(movements, TODAY), *columns
    )
    monkeypatch.setattr(relational, "MAX_GROUP_ROWS", 1)
    assert relational.repartition_unless_skewed(movements, OFFER_KEY) is movements
