"""Tests for plan flags and downstream reports, using hand-calculated results for one listing.

The listing sells 10 units a day, and each of its offers has a 30-day planning horizon:

- ``m`` has a 100% share and 100 units in stock, with 200 arriving on day 15 and 50 on day 20. It is
  out of stock from day 9 to 14, loses 50 units and needs 80 by express. Its SKU's pool holds 90.
- ``dry`` has the same SKU, a 50% share and no stock. It loses 150 units and needs 75 by express
  (days 6 to 20) and 45 by air.
- ``kept`` matches ``dry`` but has a do-not-ship policy.
- ``slow`` has a 1% share and 100 in stock. ``idle`` has a zero share and ``unset`` a null share.
"""

from dataclasses import replace

import pytest

from shelfward import Run
from shelfward.operators import parameters
from shelfward.plans import stages
from shelfward.queries import demand, history, insights, planning, quality
from shelfward.sources.publication import NotPublished
from tests.builders import TODAY, day, table, values, write_inputs
from tests.tidy_inputs import CLEAN_INPUTS

SETTINGS = CLEAN_INPUTS["offer_shares"][0] | {
    "horizon": 30,
    "owner": "Lu",
    "style": "s",
}
STOCK = CLEAN_INPUTS["fba_stock"][-1]
LISTING_INPUTS = CLEAN_INPUTS | {
    "offer_shares": [
        SETTINGS,
        SETTINGS | {"msku": "dry", "sku_share": 0.5, "owner": None},
        SETTINGS
        | {"msku": "kept", "sku_share": 0.5, "ship_policy": "不发货", "style": None},
        SETTINGS | {"msku": "slow", "sku": "k2", "sku_share": 0.01, "style": "t"},
        SETTINGS | {"msku": "idle", "sku": "k2", "sku_share": 0, "style": "t"},
        SETTINGS | {"msku": "unset", "sku": "k2", "sku_share": None, "style": "t"},
    ],
    "fba_stock": [
        STOCK | {"avg_15d": 6, "avg_30d": 3},
        STOCK | {"avg_15d": 99, "avg_30d": 99},
        STOCK | {"msku": "dry", "available": 0, "avg_15d": 2, "avg_30d": 1},
        STOCK | {"msku": "kept", "available": 0, "avg_15d": 2, "avg_30d": -5},
        STOCK | {"msku": "slow", "sku": "k2", "age_over_365": 40},
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    hub_stock = CLEAN_INPUTS["product_stock"][0]
    other_site_stock = hub_stock | {
        "platform_site": "AMAZON:A:US",
        "available": 5,
        "ordered": 20,
        "in_transit": 1,
    }
    overrides = {"product_stock": [*CLEAN_INPUTS["product_stock"], other_site_stock]}
    return write_inputs(
        tmp_path_factory.mktemp("listing"), **LISTING_INPUTS | overrides
    )


def test_replenish_flag_has_three_values(spark, folder):
    plan = planning.replenishment_plan(spark, folder)
    detail_columns = ("pool_jp", "overseas_stock", "fnsku")
    assert values(plan, "msku", "replenish", "lost_units", *detail_columns) == [
        ("dry", "是", 150, 90, 7, None),
        ("idle", "该SKU销占比为0", 0, 0, 0, None),
        ("kept", "否", 150, 90, 7, None),
        ("m", "是", 50, 90, 7, "X1"),
        ("slow", "否", 0, 0, 0, None),
        ("unset", "该SKU销占比为0", 0, 0, 0, None),
    ]


def test_horizon_demand_is_forecast_times_share(spark, folder):
    assert dict(values(demand.horizon_demand(spark, folder), "msku", "units")) == (
        {"m": 300, "dry": 150, "kept": 150, "slow": 3, "idle": 0, "unset": None}
    )


def test_horizon_demand_stops_at_forecast_end_and_ignores_manual_rates(spark, tmp_path):
    june_forecast = CLEAN_INPUTS["listing_forecasts"][0] | {
        "rate_1": 99,
        "days_1": "50",
    }
    folder = write_inputs(
        tmp_path,
        listing_forecasts=[june_forecast],
        offer_shares=[SETTINGS | {"sku_share": 0.009}],
    )
    assert values(
        demand.horizon_demand(spark, folder), "horizon", "forecast_days", "units"
    ) == [(30, 21, 1)]


def test_freight_rollup_aggregates_items_to_replenish(spark, folder):
    assert values(insights.freight_rollup(spark, folder)) == [
        ("base", "all", "", "", 2, 1, 155, 45, 0, 30, 200),
        ("base", "owner", "JP", "", 1, 1, 75, 45, 0, 30, 150),
        ("base", "owner", "JP", "Lu", 1, 0, 80, 0, 0, 0, 50),
        ("base", "site", "JP", "", 2, 1, 155, 45, 0, 30, 200),
    ]


def test_top_lost_sales_excludes_do_not_ship_items(spark, folder):
    assert values(
        insights.top_lost_sales(spark, folder), "position", "msku", "stockout_days"
    ) == [
        (1, "dry", 30),
        (2, "m", 6),
    ]


def test_top_lost_sales_breaks_ties_by_msku_and_limits_to_twenty(spark, tmp_path):
    mskus = [f"m{n:02}" for n in range(22)]
    tables = {
        "offer_shares": [SETTINGS | {"msku": msku} for msku in reversed(mskus)],
        "fba_stock": [STOCK | {"msku": msku} for msku in mskus],
    }
    top_losses = insights.top_lost_sales(
        spark, write_inputs(tmp_path, **LISTING_INPUTS | tables)
    )
    assert values(top_losses, "position", "msku") == list(
        enumerate(mskus[:20], start=1)
    )


def test_purchase_gap_counts_all_local_stock_once(spark, folder):
    assert values(insights.purchase_gap(spark, folder)) == [
        ("base", "k", 200, 95, 1, 20, 0, 84)
    ]


def test_arrival_delays_extend_only_stockouts_ended_by_inbound_freight(spark, folder):
    assert values(
        insights.arrival_delay_impact(spark, folder).drop("scenario", "site")
    ) == [
        (0, 6, 3, 60 + 6, 300 + 50),
        (7, 6, 3, 60 + 13, 300 + 120),
        (14, 6, 3, 60 + 20, 300 + 190),
        (30, 6, 3, 60 + 21, 300 + 200),
    ]


@pytest.mark.parametrize("load, saved", [(200, 50), (15, 30)])
def test_expediting_recovers_pre_arrival_losses_up_to_shipment_qty(
    spark, tmp_path, load, saved
):
    lines = {"shipment_lines": [CLEAN_INPUTS["shipment_lines"][0] | {"qty": load}] * 2}
    candidates = insights.expedite_candidates(
        spark, write_inputs(tmp_path, **LISTING_INPUTS | lines)
    )
    assert values(candidates) == [("base", "O", "FBA1", day(15), 1, saved)]


def test_excess_stock_is_closing_stock_of_items_without_stockouts(spark, folder):
    assert values(insights.excess_stock(spark, folder)) == [
        ("base", "A:JP", "k2", "slow", 30, 100, 0, 97, 40)
    ]


def test_shipping_reduces_lost_sales_by_allocated_pool_stock(spark, folder):
    # The pool's 90 units are allocated to express needs: 75 to the item with the earliest stockout
    # and 15 to the next.
    result = insights.stockouts_after_shipping(spark, folder).drop(
        "scenario", "shop_site", "sku"
    )
    assert values(result) == [
        ("dry", 120, 75, 150, 30, 75, 16, 0, 30),
        ("idle", 0, 0, 0, 0, 0, 0, 30, 0),
        ("kept", 0, 0, 150, 30, 150, 30, 0, 150),
        ("m", 80, 15, 50, 6, 35, 4, 11, 0),
        ("slow", 0, 0, 0, 0, 0, 0, 30, 0),
        ("unset", 0, 0, 0, 0, 0, 0, 30, 0),
    ]


def test_recent_sales_shares_are_computed_by_style_and_sku(spark, folder):
    shares = history.recent_sales_shares(spark, folder).filter(
        "window_days = 15 AND msku != 'unset'"
    )
    assert values(
        shares, "msku", "item_rate", "listing_rate", "style_share", "sku_share"
    ) == [
        ("dry", 2, 10, 0.8, 0.25),
        ("idle", 0, 10, 0, 0),
        ("kept", 2, 10, 0.2, 1),
        ("m", 6, 10, 0.8, 0.75),
        ("slow", 0, 10, 0, 0),
    ]


def test_forecast_is_compared_to_last_thirty_days_of_sales(spark, folder):
    assert values(history.forecast_vs_recent_sales(spark, folder)) == [
        ("base", "JP", "L", 6, 10, 4, 2.5)
    ]


def test_share_sum_audit_allows_two_percent_tolerance(spark, tmp_path):
    shares_by_listing = {
        "low": [0.5, 0.479],
        "least": [0.5, 0.48],
        "most": [1.02],
        "high": [1.021],
        "gap": [1, None],
    }
    folder = write_inputs(
        tmp_path,
        listing_forecasts=[
            CLEAN_INPUTS["listing_forecasts"][0] | {"listing": name}
            for name in shares_by_listing
        ],
        offer_shares=[
            SETTINGS | {"listing": name, "msku": f"{name}{n}", "sku_share": share}
            for name, shares in shares_by_listing.items()
            for n, share in enumerate(shares)
        ],
    )
    assert values(quality.share_sum_audit(spark, folder).drop("scenario", "site")) == [
        ("gap", 2, 1, 1),
        ("high", 1, 0, 1.021),
        ("low", 2, 0, 0.979),
    ]


def test_site_labels_are_deduplicated_per_sku(spark):
    tiers = [
        ("k", "US", "短尾"),
        ("k", "DE", "长尾"),
        ("k", "US", "短尾"),
        ("k", None, "中尾"),
    ]
    tiers += [("bare", "US", None), (None, "US", "短尾")]
    rows = [
        {"scenario": "base", "sku": sku, "site": site, "tier": tier}
        for sku, site, tier in tiers
    ]
    shares = table(
        spark,
        "offer_shares",
        *rows,
        rows[0] | {"scenario": "other", "demand_class": "A"},
    )
    enriched = parameters.enrich_shares(shares, table(spark, "offer_catalog"))
    assert values(enriched, "source_row", "tier_labels", "demand_labels") == [
        *((row, "DE：长尾;US：短尾", None) for row in (1, 2, 3, 4)),
        (5, None, None),
        (6, None, None),
        (7, "US：短尾", "US：A"),
    ]


def test_unplanned_supply_reports_closest_matching_settings_row(spark, tmp_path):
    shares = [
        SETTINGS,
        SETTINGS | {"msku": "a", "sku": "other"},
        SETTINGS | {"msku": "a", "horizon": 0},
        SETTINGS | {"msku": "b", "sku": "other"},
        *[SETTINGS | {"msku": '"B" ', "shop": "a", "source_file": "typo.xlsx"}] * 2,
        SETTINGS | {"msku": "C", "sku": "other"},
        SETTINGS | {"msku": "É"},
    ]
    stock = [STOCK | {"msku": msku} for msku in "mabcé"] + [
        STOCK | {"msku": "none", "available": 0}
    ]
    folder = write_inputs(
        tmp_path, **LISTING_INPUTS | {"offer_shares": shares, "fba_stock": stock}
    )
    unplanned = quality.unplanned_supply(spark, folder)
    assert values(unplanned, "msku", "reason", "source_row", "source_file") == [
        ("a", "rejected", 3, None),
        ("b", "misspelt", 5, "typo.xlsx"),
        ("c", "other_sku", 7, None),
        ("é", "no_settings", None, None),
    ]


def test_changes_between_two_published_plans(spark, tmp_path):
    def publish_plan(run, *items):
        df = spark.createDataFrame(
            items, "msku string, replenish string, first_stockout_day int"
        )
        plan = df.selectExpr(
            "*",
            *(f"'x' AS {key}" for key in ("scenario", "shop_site", "sku")),
            *(
                f"1L AS {column}"
                for column in (
                    "opening",
                    "inbound",
                    "lost_units",
                    "express",
                    "air",
                    "sea",
                )
            ),
            "int(first_stockout_day < 30) AS stockout_days",
        )
        run.output("plan").publish({"plan": plan})

    run = Run(spark, "", str(tmp_path), TODAY)
    publish_plan(run, ("a", "是", 5), ("b", "是", 5), ("c", "否", 30), ("d", "是", 0))
    with pytest.raises(NotPublished):
        stages.publish_changes(run, day(-7))
    publish_plan(
        replace(run, as_of=day(-7)),
        ("a", "是", 9),
        ("b", "否", 30),
        ("c", "是", 1),
        ("e", "否", 2),
    )
    publish_plan(replace(run, as_of=day(-14)), ("a", "是", 9))
    weekly_output = stages.publish_changes(run, day(-7))
    assert stages.publish_changes(run, day(-14)).read("changes").count() == 4
    changes = weekly_output.read("changes")
    assert values(
        changes, "msku", "change", "units", "stockout_date", "shift_days"
    ) == [
        ("a", "open", 3, day(5), 3),
        ("b", "new", 3, day(5), None),
        ("c", "cleared", 3, None, None),
        ("d", "new", 3, TODAY, None),
        ("e", "none", None, None, None),
    ]
