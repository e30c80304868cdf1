"""Build item demand curves from monthly forecasts and manual rate overrides.

Day 0 is the run date. Demand only changes at the start of a month or manual segment, so a curve is
stored as a few *steps*, ``struct(first_day, end_day, rate)`` with an exclusive ``end_day``, rather
than one row per day. The number of steps is bounded by the calendar, regardless of table size.
"""

import re
from datetime import date

from pyspark.sql import DataFrame

from shelfward.functions.quantities import truncate_quantity
from shelfward.functions.sql import all_not_null, empty_array, literal, record
from shelfward.functions.text import parse_segment_length
from shelfward.operators.relational import (
    attach,
    derive,
    derive_once,
    deduplicate_by_key,
    deduplicate_wide_rows,
    aggregate_by,
)
from shelfward.vocabulary import ITEM_KEY, LISTING_KEY

HAS_SHARES = all_not_null(["style_share", "sku_share"])


def filter_current_forecasts(forecasts: DataFrame, as_of: date) -> DataFrame:
    """Return valid forecast rows from the run month onward, with dates truncated to the month."""
    is_valid = all_not_null([*LISTING_KEY, "monthly_units"])
    return forecasts.filter(
        f"{is_valid} AND month >= {literal(as_of.replace(day=1))}"
    ).selectExpr(
        *LISTING_KEY, "trunc(month, 'month') AS month", "monthly_units", "source_row"
    )


def build_forecast_calendar(
    monthly_forecasts: DataFrame, as_of: date, by_listing: bool = False
) -> DataFrame:
    """Convert each listing's monthly forecasts to contiguous daily-rate periods from the run date.

    Duplicate months keep the first row. If a month is missing, later months shift earlier.
    Use ``by_listing`` for materialized input: rows are counted first and, unless a listing may be
    too large for one task, deduplication and the running day total share one shuffle and sort.
    """
    keys = [*LISTING_KEY, "month"]
    if by_listing:
        deduplicated = deduplicate_wide_rows(
            monthly_forecasts, keys, joined_on=LISTING_KEY
        )
    else:
        deduplicated = deduplicate_by_key(monthly_forecasts, keys)
    days_left = f"datediff(last_day(month), greatest(month, {literal(as_of)})) + 1"
    running_window = (
        f"PARTITION BY {', '.join(LISTING_KEY)} ORDER BY month ROWS UNBOUNDED PRECEDING"
    )
    return derive(deduplicated, days=days_left).selectExpr(
        *LISTING_KEY,
        "month",
        "days",
        f"CAST(sum(days) OVER ({running_window}) - days AS INT) AS first_day",
        "monthly_units / dayofmonth(last_day(month)) AS daily_units",
    )


def get_segment_numbers(columns: list[str]) -> list[int]:
    """Return each N that has both a ``rate_N`` and a ``days_N`` column, in ascending order."""
    rate_matches = filter(
        None, (re.fullmatch(r"rate_([0-9]+)", column) for column in columns)
    )
    return sorted(
        int(match[1]) for match in rate_matches if f"days_{match[1]}" in columns
    )


def manual_schedules(forecasts: DataFrame) -> DataFrame:
    """Return ordered ``segments`` and total ``manual_days`` per listing with manual overrides.

    Planners may enter overrides on any of a listing's rows, so the first non-null value in each
    column is used. Segments without a rate or a parseable, positive length are skipped.
    """
    segment_numbers = get_segment_numbers(forecasts.columns)
    if not segment_numbers:
        empty_segments = empty_array(
            "segment INT, rate DOUBLE, days INT, first_day INT"
        )
        return forecasts.limit(0).selectExpr(
            *LISTING_KEY, f"{empty_segments} AS segments", "0 AS manual_days"
        )
    override_columns = [
        f"{prefix}_{n}" for n in segment_numbers for prefix in ("rate", "days")
    ]
    has_override = " OR ".join(f"{column} IS NOT NULL" for column in override_columns)
    overrides = aggregate_by(
        forecasts.filter(f"{all_not_null(LISTING_KEY)} AND ({has_override})"),
        LISTING_KEY,
        *(
            f"min_by({c}, source_row) FILTER (WHERE {c} IS NOT NULL) AS {c}"
            for c in override_columns
        ),
    )
    length_exprs = {
        f"length_{n}": f"if(rate_{n} IS NULL, 0, greatest(0, {parse_segment_length(f'days_{n}')}))"
        for n in segment_numbers
    }
    segments, day_offset = [], "0"
    for n in segment_numbers:
        segments.append(
            record(
                segment=n, rate=f"rate_{n}", days=f"length_{n}", first_day=day_offset
            )
        )
        day_offset += f" + length_{n}"
    return derive_once(overrides, **length_exprs).selectExpr(
        *LISTING_KEY,
        f"filter(array({', '.join(segments)}), s -> s.days > 0) AS segments",
        f"{day_offset} AS manual_days",
    )


def unpivot_manual_segments(schedules: DataFrame) -> DataFrame:
    """Explode schedules into one row per manual segment."""
    return schedules.selectExpr(*LISTING_KEY, "inline(segments)")


def build_listing_curves(calendar: DataFrame, schedules: DataFrame) -> DataFrame:
    """Build each forecast listing's baseline curve (``months``) and planned curve (``steps``).

    Manual segments override the first days of the forecast and may extend past its end.
    """
    month_step = "struct(first_day, first_day + days AS end_day, daily_units AS rate)"
    forecast_curves = aggregate_by(
        calendar,
        LISTING_KEY,
        f"sort_array(collect_list({month_step})) AS months",
        "CAST(sum(days) AS INT) AS forecast_days",
    )
    manual_step = record(
        first_day="s.first_day", end_day="s.first_day + s.days", rate="s.rate"
    )
    remaining_step = record(
        first_day="greatest(m.first_day, manual_days)",
        end_day="m.end_day",
        rate="m.rate",
    )
    merged_steps = f"""concat(
        transform(segments, s -> {manual_step}),
        transform(filter(months, m -> m.end_day > manual_days), m -> {remaining_step}))"""
    return forecast_curves.join(schedules, list(LISTING_KEY), "left").selectExpr(
        *LISTING_KEY,
        "months",
        f"if(manual_days > 0, {merged_steps}, months) AS steps",
        "forecast_days",
        "coalesce(manual_days, 0) AS manual_days",
    )


def curve_length_expr(horizon: str | int) -> str:
    """Build SQL for an item's curve length in days, never padding forecasts or truncating segments."""
    return (
        f"greatest(if({HAS_SHARES}, manual_days, 0), least({horizon}, forecast_days))"
    )


def item_share_expr(listing_units: str) -> str:
    """Build SQL for an item's share of listing demand, which is null if either share is missing."""
    return f"({listing_units} * style_share * sku_share)"


def with_demand_curves(items: DataFrame, curves: DataFrame) -> DataFrame:
    """Join items to their listing's steps and add ``curve_days``, dropping items with no forecast.

    Steps span the full forecast because days of cover can extend beyond the item's horizon.
    """
    # Avoid an inner join: Spark may broadcast the items, putting a skewed listing's in one task.
    joined = attach(items, curves, LISTING_KEY, "left", variant="scenario")
    curve_length = f"if(forecast_days IS NULL, NULL, {curve_length_expr('horizon')})"
    return derive_once(joined, curve_days=curve_length).filter("curve_days IS NOT NULL")


def demand_between_expr(steps: str, first_day: str, end_day: str) -> str:
    """Build SQL for an item's demand from ``first_day`` (inclusive) to ``end_day`` (exclusive)."""
    no_overlap = f"step.first_day >= {end_day} OR step.end_day <= {first_day}"
    overlap_days = (
        f"(least(step.end_day, {end_day}) - greatest(step.first_day, {first_day}))"
    )
    merge_expr = f"if({no_overlap}, units, units + step.rate * {overlap_days})"
    listing_units = f"if({first_day} < {end_day}, aggregate({steps}, 0D, (units, step) -> {merge_expr}), 0D)"
    return item_share_expr(listing_units)


def daily_demand(items: DataFrame) -> DataFrame:
    """Explode the curves from :func:`with_demand_curves` into one row per item and day."""
    return (
        items.selectExpr("*", "inline_outer(steps)")
        .filter("first_day < curve_days")
        .selectExpr(
            "*", "explode(sequence(first_day, least(end_day, curve_days) - 1)) AS day"
        )
        .selectExpr(
            *ITEM_KEY,
            "day",
            f"{item_share_expr('rate')} AS demand",
            f"{HAS_SHARES} AND day < manual_days AS manual",
        )
    )


def compute_horizon_demand(items: DataFrame) -> DataFrame:
    """Compute each item's forecast units within its horizon, ignoring manual overrides."""
    units = demand_between_expr("months", "0", "horizon")
    return items.selectExpr(
        *ITEM_KEY,
        "horizon",
        "least(horizon, forecast_days) AS forecast_days",
        f"{truncate_quantity(units)} AS units",
    )
