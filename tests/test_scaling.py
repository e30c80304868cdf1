"""Tests for physical plan properties that affect performance on large, skewed tables."""

import re
from collections import Counter

import pytest

from shelfward.cli import discover_queries
from shelfward.operators import checks, lines, relational
from shelfward.operators.relational import attach, spread, aggregate_by
from shelfward.queries.sql import load_statement
from shelfward.sources.publication import Publication
from tests.builders import write_inputs
from tests.plans import final_plan, physical_plan, count_shuffles_with_column

QUERIES = discover_queries()

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Spark's default skew handling, scaled down from megabytes to kilobytes.
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def hot_rows(spark, spark_settings):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    spark_settings(NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF)
    return spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id",
        "if(id % 3 = 0, 'hot', string(id % 5000)) AS key",
        "md5(string(id)) AS payload",
    )


def test_skew_join_applies_between_aggregations_on_join_key(hot_rows):
    joined = attach(
        hot_rows, aggregate_by(hot_rows, ["key"], "min(id) AS first"), ["key"]
    )
    assert "skew=true" in final_plan(
        aggregate_by(joined, ["key"], "max(payload)", "sum(id - first)")
    )


def test_catalog_duplicates_uses_skew_join(hot_rows):
    catalog = hot_rows.selectExpr(
        "id AS source_row",
        "string(NULL) AS shop_site",
        "key AS msku",
        "payload AS fnsku",
    )
    assert "skew=true" in final_plan(checks.catalog_duplicates(catalog))


def test_active_lines_uses_skew_join(hot_rows):
    df = hot_rows.selectExpr("key AS order_id", "key AS shipment_id", "id", "payload")
    cartons = df.selectExpr(
        "*", *(f"payload AS {c}" for c in ("shop_site", "sku", "msku"))
    )
    cartons = cartons.selectExpr("*", "id AS qty", "id AS variance")
    shipment_columns = (
        "handling",
        "status",
        "method",
        "ship_date",
        "arrived_date",
        "eta",
    )
    shipments = aggregate_by(
        df, ["order_id", "shipment_id"], *(f"min(id) AS {c}" for c in shipment_columns)
    )
    assert "skew=true" in final_plan(lines.active_lines(shipments, cartons))


def test_skewed_offer_skus_stay_distributed_until_collected_into_full_list(hot_rows):
    items = hot_rows.selectExpr(
        "id AS source_row",
        "'base' AS scenario",
        "'A:US' AS shop_site",
        "payload AS sku",
        "if(key = 'hot', key, payload) AS msku",
    )
    no_receipts = items.selectExpr("*", "true AS credited")
    conflicts = checks.plan_key_conflicts(
        checks.find_ambiguous_offers(items), no_receipts
    )
    assert not re.search("collect_|Join", physical_plan(conflicts))
    skus = checks.conflicting_skus(conflicts, items, no_receipts)
    partition_sizes = Counter(
        partition
        for _, partition in skus.selectExpr("sku", "spark_partition_id()").collect()
    )
    assert partition_sizes.total() == 20_000 and max(partition_sizes.values()) < 4_000

    sku_lists = checks.with_sku_lists(skus)
    assert re.search(
        r"(?s)partial_collect_list.*Join.*partial_count", physical_plan(sku_lists)
    )
    (conflict,) = sku_lists.collect()
    assert conflict.sku_count == len(set(conflict.skus.split(";"))) == 20_000


def test_spread_repartitions_only_when_shuffle_partition_count_is_low(
    spark, spark_settings
):
    df = spark.range(10)
    parallelism = spark.sparkContext.defaultParallelism
    spark_settings({"spark.sql.shuffle.partitions": "1"})
    assert f"hashpartitioning(id, {parallelism})" in re.sub(
        r"#\d+L", "", physical_plan(spread(df, ["id"]))
    )
    spark_settings({"spark.sql.shuffle.partitions": str(5 * parallelism)})
    assert spread(df, ["id"]) is df


def test_replenishment_plan_shuffles_items_at_most_three_times(
    spark, messy_inputs, spark_settings, monkeypatch
):
    spark_settings(NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"})
    assert (
        count_shuffles_with_column(
            QUERIES["replenishment_plan"](spark, messy_inputs), "sku_share"
        )
        == 2
    )
    # The third shuffle is only needed to deduplicate an offer with too many rows for one task.
    monkeypatch.setattr(relational, "MAX_GROUP_ROWS", 1)
    assert (
        count_shuffles_with_column(
            QUERIES["replenishment_plan"](spark, messy_inputs), "sku_share"
        )
        == 3
    )


def test_days_of_cover_shuffles_marketplace_stock_once(
    spark, messy_inputs, spark_settings
):
    spark_settings(NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"})
    cover = QUERIES["days_of_cover"](spark, messy_inputs)
    # Per-offer aggregations shuffle partial aggregates. Their results are only shuffled again as
    # item columns, when items are joined to their demand curves.
    assert count_shuffles_with_column(cover, "fba_available") == 0
    assert count_shuffles_with_column(cover, "locked") == 1


def test_freight_rollup_skips_catalog_scan_and_cover_columns(
    spark, messy_inputs, spark_settings
):
    spark_settings({"spark.sql.debug.maxToStringFields": "999"})
    rollup = QUERIES["freight_rollup"](spark, messy_inputs)
    assert not any("offer_catalog" in file for file in rollup.inputFiles())
    assert "cover_" not in physical_plan(rollup)


def test_plan_avoids_python_udfs_and_recomputation(spark, messy_inputs, spark_settings):
    spark_settings(
        {
            "spark.sql.maxMetadataStringLength": "999",
            "spark.sql.debug.maxToStringFields": "999",
        }
    )
    plan = physical_plan(
        QUERIES["replenishment_plan"](spark, messy_inputs).filter("sea > lost_units")
    )
    assert not re.search("Python|InArrow|Cartesian|NestedLoop|SinglePartition", plan)
    assert plan.count("shipment_lines.parquet") == 1
    assert plan.count("aggregate(slice(_cuts") == 1
    assert "EqualTo(snapshot_date,2026-06-10)" in plan


def test_items_are_deduplicated_before_shuffle_and_never_broadcast(spark, messy_inputs):
    plan = physical_plan(QUERIES["daily_demand"](spark, messy_inputs))
    assert re.search(r"WindowGroupLimit .* 1, Partial", plan)
    assert set(re.findall(r"(\w+), Build(\w+)", plan)) == {("LeftOuter", "Right")}


def test_top_lost_sales_applies_limit_before_shuffle(spark, messy_inputs):
    plan = physical_plan(QUERIES["top_lost_sales"](spark, messy_inputs))
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)


def test_scenario_filter_prunes_partitions(spark, tmp_path):
    output = Publication(spark, tmp_path)
    df = spark.range(4).selectExpr("id", "string(id % 2) AS scenario")
    output.publish({"plan": df}, partition_by={"plan": "scenario"})
    plan = physical_plan(output.read("plan").filter("scenario = '1'"))
    assert re.search(r"PartitionFilters: \[[^]]*scenario", plan)


@pytest.mark.parametrize(
    "name",
    [
        *(
            "snapshot_backfill",
            "lane_performance",
            "unplanned_supply",
            "stockouts_after_shipping",
        ),
    ],
)
def test_empty_inputs_give_empty_results(spark, tmp_path, name):
    assert QUERIES[name](spark, write_inputs(tmp_path)).isEmpty()
