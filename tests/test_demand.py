from calendar import monthrange
from datetime import date

from shelfward import Planner, Policy
from shelfward.operators import demand, parameters
from shelfward.queries import history, open_planner
from shelfward.vocabulary import OFFER_KEY
from tests.builders import make_planner, table, values
from tests.comparison import assert_same_rows

LISTING = {"scenario": "base", "site": "US", "listing": "L"}
ITEM = LISTING | {
    "shop": "A",
    "sku": "k",
    "msku": "m",
    "style_share": 1.0,
    "sku_share": 1.0,
}


def month(month_number, units, **overrides):
    return (
        LISTING
        | {"month": date(2026, month_number, 1), "monthly_units": units}
        | overrides
    )


def compute_daily_demand(spark, forecasts, **settings):
    planner = make_planner(
        spark, listing_forecasts=forecasts, offer_shares=[ITEM | settings]
    )
    return [
        units
        for _, units in values(
            demand.daily_demand(planner.item_demand), "day", "demand"
        )
    ]


def test_calendar_months_are_sorted_deduplicated_and_contiguous(spark):
    forecasts = [
        month(9, 600),
        month(5, 1),
        month(6, 300),
        month(6, 999),
        month(7, None),
    ]
    calendar_df = make_planner(spark, listing_forecasts=forecasts).calendar
    assert values(calendar_df, "first_day", "days", "daily_units") == [
        (0, 21, 10),
        (21, 30, 20),
    ]


def test_item_demand_is_listing_forecast_scaled_by_shares(spark):
    assert (
        compute_daily_demand(
            spark, [month(6, 3000)], style_share=0.5, sku_share=0.2, horizon=3
        )
        == [10] * 3
    )


def test_forecast_shorter_than_horizon_is_not_padded(spark):
    assert compute_daily_demand(spark, [month(6, 30)], horizon=120) == [1] * 21


def test_segments_override_initial_days_in_numeric_order(spark):
    forecasts = [
        month(6, 30, rate_12=7.0, days_12="1", rate_2=5.0, rate_3=9.0, days_3="8~4"),
        month(5, 30, rate_2=99.0, days_2="10~12"),
    ]
    assert compute_daily_demand(spark, forecasts, horizon=5) == [5, 5, 7, 1, 1]


def test_segments_can_extend_beyond_horizon_and_forecast(spark):
    assert (
        compute_daily_demand(spark, [month(6, 30, rate_1=5.0, days_1="30")], horizon=2)
        == [5] * 30
    )


def test_segments_are_ignored_when_share_is_null(spark):
    forecasts = [month(6, 30, rate_1=5.0, days_1="30")]
    assert compute_daily_demand(spark, forecasts, horizon=2, sku_share=None) == [
        None,
        None,
    ]


def test_missing_settings_use_policy_defaults(spark):
    planner = make_planner(
        spark,
        Policy(air_day=25, tier_horizons={"new": 40}),
        listing_forecasts=[month(6, 30)],
        offer_shares=[
            ITEM | {"tier": "new", "sea_day": 45},
            ITEM | {"msku": "n", "tier": "短尾"},
        ],
    )
    thresholds = values(planner.items, "horizon", "express_day", "air_day", "sea_day")
    assert thresholds == [(40, 5, 25, 45)]


def test_recent_sales_plan_matches_equivalent_flat_forecast_plan(spark, messy_inputs):
    planner = open_planner(spark, messy_inputs)
    base_df = planner.item_settings.filter("scenario = 'base' AND horizon < 500")
    result_df = history.recent_sales_freight(spark, messy_inputs).join(
        base_df, list(OFFER_KEY), "left_semi"
    )
    items = result_df.join(
        base_df.drop("scenario", "source_row"), list(OFFER_KEY)
    ).collect()
    shares = [
        item.asDict() | {"listing": str(index), "style_share": 1, "sku_share": 1}
        for index, item in enumerate(items)
    ]
    days_by_month = {
        date(y, m, 1): monthrange(y, m)[1] for y in (2026, 2027) for m in range(1, 13)
    }
    forecasts = [
        item | {"month": month_start, "monthly_units": item["item_rate"] * days}
        for item in shares
        for month_start, days in days_by_month.items()
    ]
    inputs = planner.inputs.replace(
        offer_shares=table(spark, "offer_shares", *shares),
        listing_forecasts=table(spark, "listing_forecasts", *forecasts),
    )
    assert len(shares) == 2 * base_df.count()
    actual_df = result_df.drop("item_rate")
    assert_same_rows(actual_df, Planner(inputs).assessed.select(actual_df.columns))


def test_every_settings_row_is_planned_or_rejected_with_reason(spark):
    shares = [
        ITEM | {"horizon": 9},
        ITEM | {"horizon": 9},
        ITEM | {"shop": None},
        ITEM | {"msku": "a", "horizon": 0},
        ITEM | {"msku": "a", "horizon": 9},
        ITEM | {"msku": "b", "horizon": 9, "listing": "other"},
    ]
    planner = make_planner(spark, listing_forecasts=[month(6, 30)], offer_shares=shares)
    rejected_df = parameters.unplannable_items(
        planner.inputs["offer_shares"], planner.forecast_months
    )
    assert values(planner.items, "source_row") == [(1,)]
    assert values(rejected_df, "source_row", "reason") == [
        (2, "repeated"),
        (3, "null_key"),
        (4, "no_horizon"),
        (5, "repeated"),
        (6, "no_forecast"),
    ]
