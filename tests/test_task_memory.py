"""Tests that query plans limit task memory by minimizing sorts and aggregations of large inputs."""

import re
from datetime import date

import pytest

from shelfward.operators import backtest, checks, demand, parameters, relational
from shelfward.plans import stages
from shelfward.queries import open_planner, create_trial_run
from shelfward.vocabulary import ITEM_KEY, OFFER_KEY
from tests.builders import TODAY, table, values
from tests.plans import (
    physical_plan,
    count_shuffles_with_column,
    count_sorts_with_column,
)


@pytest.fixture(scope="module")
def run(spark, messy_inputs):
    """Return a trial run with a published plan."""
    trial_run = create_trial_run(spark, messy_inputs)
    stages.plan_from_inputs(trial_run)
    return trial_run


@pytest.fixture
def planner(spark, messy_inputs, spark_settings):
    """Return a planner with auto-broadcast and AQE disabled so joins shuffle as on large tables."""
    spark_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    return open_planner(spark, messy_inputs)


def test_enrich_shares_sorts_shares_once(planner):
    shares = planner.inputs["offer_shares"]
    catalog = planner.inputs["offer_catalog"]
    assert (
        count_sorts_with_column(parameters.enrich_shares(shares, catalog), "sku_share")
        == 1
    )


def test_tier_labels_are_grouped_by_scenario_and_skip_nulls(spark):
    rows_and_labels = [
        (("base", "A", "US", "long"), "DE：short;US：long"),
        (("base", "A", "US", "long"), "DE：short;US：long"),
        (("base", "A", "DE", "short"), "DE：short;US：long"),
        (("base", "A", None, "mid"), "DE：short;US：long"),
        (("last15", "A", "US", "mid"), "US：mid"),
        (("last30", "A", "US", None), None),
        (("", "A", "US", ""), "US："),
        ((None, "A", "US", "long"), None),
        (("base", None, "US", "long"), None),
    ]
    rows = [
        dict(zip(("scenario", "sku", "site", "tier"), row))
        for row, _ in rows_and_labels
    ]
    shares = table(spark, "offer_shares", *rows)
    catalog = table(spark, "offer_catalog")
    labelled = values(
        parameters.enrich_shares(shares, catalog), "source_row", "tier_labels"
    )
    assert [label for _, label in labelled] == [label for _, label in rows_and_labels]
    assert parameters.enrich_shares(shares.limit(0), catalog).isEmpty()


def test_forecast_calendar_shuffles_and_sorts_months_once(planner):
    calendar = demand.build_forecast_calendar(
        planner.forecast_months, TODAY, by_listing=True
    )
    assert (
        count_shuffles_with_column(calendar, "month")
        == count_sorts_with_column(calendar, "month")
        == 1
    )
    assert "Aggregate" not in physical_plan(calendar)
    assert values(calendar) == values(planner.calendar) != []


@pytest.mark.parametrize("max_group_rows", [1, relational.MAX_GROUP_ROWS])
def test_forecast_calendar_keeps_first_valid_row_per_month_for_any_group_size(
    spark, monkeypatch, max_group_rows
):
    monkeypatch.setattr(relational, "MAX_GROUP_ROWS", max_group_rows)
    listing = {"scenario": "base", "site": "US", "listing": "L"}
    forecasts = table(
        spark,
        "listing_forecasts",
        listing | {"month": date(2026, 8, 1), "monthly_units": None},
        listing | {"month": date(2026, 8, 9), "monthly_units": 62.0},
        listing | {"month": date(2026, 8, 1), "monthly_units": 31.0},
        listing | {"month": date(2026, 6, 1), "monthly_units": 30.0},
        listing | {"month": None, "monthly_units": 5.0},
        listing | {"month": date(2026, 7, 1), "monthly_units": 5.0, "listing": None},
    )
    months = demand.filter_current_forecasts(forecasts.union(forecasts), TODAY)
    calendar = demand.build_forecast_calendar(months, TODAY, by_listing=True)
    assert values(calendar, "first_day", "days", "daily_units") == [
        (0, 21, 1.0),
        (21, 31, 2.0),
    ]
    assert demand.build_forecast_calendar(
        months.limit(0), TODAY, by_listing=True
    ).isEmpty()


def test_demand_curve_join_does_not_sort_items_again(run, planner):
    outlook = stages._outlook(run, run.planner())
    assert count_sorts_with_column(outlook, "sku_share") == 1
    assert re.search(
        r"ShuffledHashJoin .*listing.* LeftOuter, BuildRight", physical_plan(outlook)
    )
    curve_columns = (*ITEM_KEY, "curve_days", "string(steps)")
    assert (
        values(outlook, *curve_columns)
        == values(planner.item_demand, *curve_columns)
        != []
    )


def test_backtest_joins_items_to_one_materialized_actuals_table(
    run, planner, monkeypatch
):
    plans, original_backtest = [], backtest.backtest

    def backtest_spy(outlook):
        plans.append(physical_plan(outlook))
        return original_backtest(outlook)

    monkeypatch.setattr(backtest, "backtest", backtest_spy)
    stages.publish_backtest(run)
    assert not re.search("fba_stock|shipment_lines|shipment_headers", plans[0])
    # One join each for stock, arrivals and actuals.
    assert (
        len(re.findall(r"SortMergeJoin \[shop_site#\d+, sku#\d+, msku#\d+\]", plans[0]))
        == 3
    )


def test_backtest_keeps_offers_with_only_late_units_or_only_actual_stock(
    run, monkeypatch
):
    offer_keys = [
        row[1:] for row in values(stages.publish_backtest(run).read("items"), *ITEM_KEY)
    ]
    late_only_key, stock_only_key, *_ = sorted(set(offer_keys))
    null_key = (None, None, None)
    key_schema = "shop_site string, sku string, msku string"
    late_df = run.spark.createDataFrame(
        [(*late_only_key, 5), (*null_key, 9)], f"{key_schema}, late_units long"
    )
    actuals_df = run.spark.createDataFrame(
        [(*stock_only_key, 3, 7.0), (*null_key, 9, 9.0)],
        f"{key_schema}, actual_stock long, actual_sales double",
    )
    monkeypatch.setattr(backtest, "late_units", lambda *_: late_df)
    monkeypatch.setattr(backtest, "actual_figures", lambda *_: actuals_df)
    items = stages.publish_backtest(run).read("items")
    expected_by_offer = {late_only_key: (5, None), stock_only_key: (0, 3)}
    expected = [
        (*offer, *expected_by_offer.get(offer, (0, None)))
        for offer in sorted(offer_keys)
    ]
    assert values(items, *OFFER_KEY, "late_units", "actual_stock") == expected
