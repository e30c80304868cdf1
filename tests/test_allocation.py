"""Tests comparing allocation with hand-calculated cases and a unit-by-unit reference."""

import random
from collections import defaultdict

import pytest

from shelfward.operators import allocation
from shelfward.vocabulary import MODES, POOLS
from tests.builders import values

ITEMS_SCHEMA = """site string, sku string, msku string, express bigint, air bigint, sea bigint,
    first_stockout_day int, ship_policy string"""


def make_items_df(spark, rows):
    return spark.createDataFrame(rows, ITEMS_SCHEMA).selectExpr(
        "*", "'base' AS scenario", "concat('A:', site) AS shop_site"
    )


def make_pools_df(spark, stock):
    rows = [
        (sku, *(units.get(site, 0) for site in POOLS), 0)
        for sku, units in stock.items()
    ]
    columns = ", ".join(
        f"{column} bigint" for column in [*POOLS.values(), "in_transit"]
    )
    return spark.createDataFrame(rows, f"sku string, {columns}")


def pooled(spark, rows, stock):
    return allocation.with_pools(
        make_items_df(spark, rows), make_pools_df(spark, stock)
    )


def test_own_pool_prioritizes_faster_modes_and_sets_borrow_flag(spark):
    stock = {
        "a": {"US": 60, "DE": 1},
        "b": {"US": 60, "共享": 500},
        "c": {"US": -5, "DE": 9},
    }
    rows = [("US", sku, "m", 30, 50, 40, 0, None) for sku in "abcd"]
    result_df = allocation.with_own_pool_allocation(pooled(spark, rows, stock))
    assert values(
        result_df,
        "sku",
        *allocation.SHIPPABLE_COLUMNS,
        *allocation.SHORTFALL_COLUMNS,
        "borrow",
    ) == [
        ("a", 30, 30, 0, 0, 20, 40, True),
        ("b", 30, 30, 0, 0, 20, 40, False),
        ("c", 0, 0, 0, 30, 50, 40, True),
        ("d", 0, 0, 0, 30, 50, 40, False),
    ]


def test_allocates_from_other_pools_in_order(spark):
    items_df = pooled(
        spark,
        [("US", "k", "m", 30, 50, 40, 0, None)],
        {"k": {"US": 60, "CA": 25, "共享": 20}},
    )
    result_df = allocation.allocate_from_all_pools(items_df)
    assert values(
        result_df, "mode", "own_qty", "borrowed_qty", "shortfall", "note"
    ) == [
        ("air", 30, 20, 0, "CA:20  "),
        ("express", 30, 0, 0, ""),
        ("sea", 0, 25, 15, "CA:5  共享:20  缺货数:15"),
    ]


def test_transfers_from_largest_surplus_to_largest_shortfall(spark):
    rows = [("US", "k", "m", 0, 0, 100, 0, None), ("CA", "k", "m", 0, 30, 0, 0, None)]
    rows.append(("JP", "k", "m", 999, 0, 0, 0, "不发货"))
    pools_df = make_pools_df(spark, {"k": {"UK": 80, "TK本地仓": 80, "共享": 999}})
    transfers_df = allocation.plan_cross_site_transfers(
        make_items_df(spark, rows), pools_df
    )
    assert values(transfers_df, "step", "from_site", "to_site", "qty") == [
        (1, "TK本地仓", "US", 80),
        (2, "UK", "CA", 30),
        (3, "UK", "US", 20),
    ]


@pytest.fixture(scope="module")
def crowd():
    """Generate skewed items (half share one hot SKU) and stock levels from negative to surplus."""
    rng = random.Random(3)
    stock = {"hot": 2500, "none": 0, "owed": -4, "one": 1, "tight": 170, "ample": 10**6}
    rows = [
        (
            "US",
            rng.choice(["hot"] * 4 + list(stock)),
            f"m{number}",
            *(rng.choice([0, rng.randint(1, 30)]) for _ in MODES),
            rng.randrange(3),
            rng.choice(["发货", "发货", None, "不发货"]),
        )
        for number in range(400)
    ]
    requests_by_sku = defaultdict(list)
    for _, sku, msku, *quantities, stockout_day, policy in rows:
        if policy != "不发货":
            requests_by_sku[sku].append((msku, quantities, stockout_day))
    return rows, stock, requests_by_sku


GROUP_LIMITS = pytest.mark.parametrize(
    "max_group_rows", [10**6, 20], ids=["window", "slices"]
)


@GROUP_LIMITS
def test_contended_pools_are_allocated_in_priority_order(
    spark, crowd, spark_settings, max_group_rows
):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows, stock, requests_by_sku = crowd
    expected = []
    for sku, requests in requests_by_sku.items():
        remaining = max(stock[sku], 0)
        for mode_index, mode in enumerate(MODES):
            for msku, quantities, _ in sorted(
                requests, key=lambda request: (request[2], request[0])
            ):
                if quantities[mode_index]:
                    expected.append(
                        (msku, mode, min(remaining, quantities[mode_index]))
                    )
                    remaining -= expected[-1][2]

    items_df = pooled(spark, rows, {sku: {"US": units} for sku, units in stock.items()})
    result_df = allocation.allocate_by_priority(items_df, max_group_rows)
    assert values(result_df, "msku", "mode", "allocated") == sorted(expected)


@GROUP_LIMITS
def test_fair_share_matches_round_robin_allocation(
    spark, crowd, spark_settings, max_group_rows
):
    spark_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows, stock, requests_by_sku = crowd
    expected = {}
    for sku, requests in requests_by_sku.items():
        demand = {
            msku: sum(quantities)
            for msku, quantities, _ in sorted(requests)
            if sum(quantities)
        }
        allocated, remaining = dict.fromkeys(demand, 0), stock[sku]
        while remaining > 0 and allocated != demand:
            for msku in [msku for msku in demand if allocated[msku] < demand[msku]][
                :remaining
            ]:
                allocated[msku] += 1
                remaining -= 1
        expected |= allocated

    items_df = pooled(spark, rows, {sku: {"US": units} for sku, units in stock.items()})
    result_df = allocation.allocate_fair_share(items_df, max_group_rows)
    assert dict(values(result_df, "msku", "allocated")) == expected
