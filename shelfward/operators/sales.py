"""Recent actual sales per offer, used to validate forecasts or as an alternative to them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from shelfward.functions.sql import literal, record
from shelfward.operators.inventory import SALES_AVERAGES, deduplicate_offer_stock
from shelfward.operators.relational import attach, derive, aggregate_by
from shelfward.vocabulary import LISTING_KEY, OFFER_KEY

SALES_WINDOWS = (15, 30)


def with_recent_sales(items: DataFrame, fba_snapshot: DataFrame) -> DataFrame:
    """Add each offer's average daily sales, replacing null or negative values with 0."""
    averages = deduplicate_offer_stock(fba_snapshot).selectExpr(
        *OFFER_KEY, *SALES_AVERAGES
    )
    clamped_exprs = {column: f"greatest(0D, {column})" for column in SALES_AVERAGES}
    return derive(items.join(averages, list(OFFER_KEY), "left"), **clamped_exprs)


def compute_recent_sales_shares(
    items: DataFrame, windows: Sequence[int] = SALES_WINDOWS
) -> DataFrame:
    """Decompose each item's recent sales rate into a listing rate, a style share and a SKU share.

    Expects the items of a single scenario with their recent sales. Null styles form their own group.
    """
    sales = items.selectExpr(
        *OFFER_KEY,
        "site",
        "listing",
        "style",
        "struct(style) AS style_key",
        _explode_windows_expr(windows),
    )
    listing_keys = ["window_days", "site", "listing"]
    style_rates = aggregate_by(
        sales, [*listing_keys, "style_key"], "sum(item_rate) AS style_rate"
    )
    listing_rates = aggregate_by(
        style_rates, listing_keys, "sum(style_rate) AS listing_rate"
    )
    rates = attach(style_rates, listing_rates, listing_keys)
    return attach(sales, rates, [*listing_keys, "style_key"]).selectExpr(
        "window_days",
        *OFFER_KEY,
        "site",
        "listing",
        "style",
        "item_rate",
        "listing_rate",
        "coalesce(try_divide(style_rate, listing_rate), 0) AS style_share",
        "coalesce(try_divide(item_rate, style_rate), 0) AS sku_share",
    )


def build_run_rate_scenarios(
    items: DataFrame, windows: Sequence[int] = SALES_WINDOWS
) -> DataFrame:
    """Build one run-rate scenario per window, e.g. ``sales15`` from the 15-day sales average.

    Expects the items of a single scenario with their recent sales. Each item gets a flat demand
    curve that requires no forecast or shares.
    """
    return derive(
        items.selectExpr("*", _explode_windows_expr(windows)),
        scenario="concat('sales', window_days)",
        steps=f"array({record(first_day=0, end_day='horizon', rate='item_rate')})",
        curve_days="horizon",
        style_share="1D",
        sku_share="1D",
    )


def compare_forecast_to_recent_sales(
    items: DataFrame, calendar: DataFrame, as_of: date
) -> DataFrame:
    """Compare each listing's current-month forecast with its items' last 30 days of sales."""
    sales = aggregate_by(
        items, LISTING_KEY, "count(*) AS item_count", "sum(avg_30d) AS recent_rate"
    )
    current_forecast = calendar.filter(f"month = {literal(as_of.replace(day=1))}")
    return current_forecast.join(sales, list(LISTING_KEY)).selectExpr(
        *LISTING_KEY,
        "item_count",
        "daily_units AS forecast_rate",
        "recent_rate",
        "try_divide(daily_units, recent_rate) AS ratio",
    )


def _explode_windows_expr(windows: Sequence[int]) -> str:
    rates = ", ".join(
        record(window_days=days, item_rate=f"avg_{days}d") for days in windows
    )
    return f"inline(array({rates}))"
