"""Tests that sparse joins avoid shuffling unmatched rows."""

import pytest

from shelfward.operators import checks, relational
from shelfward.operators.relational import attach, attach_sparse
from shelfward.plans.replanning import restrict_to_offers
from shelfward.queries import open_planner
from shelfward.vocabulary import OFFER_KEY
from tests.builders import values
from tests.plans import count_shuffled_rows


@pytest.fixture
def items(spark, spark_settings):
    """Return 2,000 plan items, with auto-broadcast and AQE disabled to force shuffle joins."""
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    return spark.range(2_000).selectExpr(
        "id",
        "'base_ca' AS scenario",
        "'US' AS site",
        "'A:US' AS shop_site",
        "if(id % 100 = 1, NULL, concat('S', id)) AS sku",
        "concat('M', id div 2) AS msku",
    )


@pytest.mark.parametrize("words", [1, 1 << 19])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_sparse_join_matches_plain_join_even_with_saturated_bloom_filter(
    items, monkeypatch, how, words
):
    monkeypatch.setattr(relational, "_FILTER_WORDS", words)
    left = items.union(items.filter("id < 50"))
    join_keys = ["site", "sku"]
    lookup = items.filter("id % 7 = 1").selectExpr(*join_keys, "-id AS units")
    for right in (lookup, lookup.limit(0)):
        actual, expected = (
            join(left, right, join_keys, how) for join in (attach_sparse, attach)
        )
        assert actual.columns == expected.columns and values(actual) == values(expected)


def test_conflicting_skus_shuffles_only_conflicting_rows(items):
    conflicts = items.filter("id = 10").selectExpr(
        "'plan' AS source", "scenario", "shop_site", "msku", "2L AS sku_count"
    )
    skus = checks.conflicting_skus(
        conflicts, items, items.selectExpr("*", "true AS credited")
    )
    assert count_shuffled_rows(skus, "sku") == 2
    assert values(skus, "sku") == [("S10",), ("S11",)]


def test_replanning_shuffles_only_selected_offers(items, messy_inputs):
    planner = open_planner(items.sparkSession, messy_inputs)
    offer = (
        planner.item_settings.select(*OFFER_KEY)
        .orderBy(*OFFER_KEY)
        .limit(1)
        .localCheckpoint()
    )
    shares = restrict_to_offers(planner, offer).inputs["offer_shares"]
    assert 0 < count_shuffled_rows(shares, "sku_share") == shares.count()
