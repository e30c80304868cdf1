"""Calculate days of cover: how many days of demand an item's stock can meet."""

from pyspark.sql import DataFrame

from shelfward.functions.quantities import ROUNDING_EPSILON, rounded_ratio
from shelfward.functions.sql import record
from shelfward.operators.demand import curve_length_expr, item_share_expr
from shelfward.operators.projection import IS_PROJECTABLE
from shelfward.operators.relational import derive, derive_once
from shelfward.policy import DEFAULT_POLICY, Policy

COVER_COLUMNS = (
    "cover_on_hand",
    "cover_fba",
    "cover_all",
    "cover_local",
    "implied_rate",
)


def with_cover(outlook: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add cumulative days of cover for on-hand, inbound and locked local stock.

    Arrival dates are ignored. An item with no such stock has zero cover, even if it has no demand.
    ``implied_rate`` is the daily depletion rate of on-hand stock.
    """
    no_on_hand_cover = f"NOT {IS_PROJECTABLE} OR opening = 0"
    no_fba_cover = f"NOT {IS_PROJECTABLE} OR (opening = 0 AND shipped = 0)"
    no_total_cover = (
        f"NOT {IS_PROJECTABLE} OR (opening = 0 AND shipped = 0 AND locked = 0)"
    )
    on_hand_cover = _days_of_cover_expr("opening", policy.on_hand_cover_horizon)
    fba_cover = _days_of_cover_expr("opening + arriving", policy.fba_cover_horizon)
    total_cover = _days_of_cover_expr(
        "opening + arriving + locked", policy.all_cover_horizon
    )
    outlook_with_cover = derive_once(
        outlook,
        cover_on_hand=f"if({no_on_hand_cover}, 0, {on_hand_cover})",
        cover_fba=f"if({no_fba_cover}, 0, {fba_cover})",
        cover_all=f"if({no_total_cover}, 0, {total_cover})",
    )
    return derive(
        outlook_with_cover,
        cover_local="cover_all - cover_fba",
        implied_rate=rounded_ratio("opening", "cover_on_hand"),
    )


def _days_of_cover_expr(stock: str, horizon: int) -> str:
    """Build SQL for the first day cumulative demand exceeds stock, capped at the curve length."""
    rate = item_share_expr("step.rate")
    step_demand = f"{rate} * (step.end_day - step.first_day)"
    step_stockout_day = f"""CASE
        WHEN walk.stock <= {rate} THEN step.first_day
        WHEN walk.stock <= {step_demand} THEN step.first_day + int(ceil(walk.stock / {rate})) - 1 END"""
    first_stockout_day = f"""aggregate(
        steps,
        {record(stock=f"{stock} + {ROUNDING_EPSILON}", day="int(NULL)")},
        (walk, step) -> if(
            walk.day IS NULL, {record(stock=f"walk.stock - {step_demand}", day=step_stockout_day)}, walk),
        walk -> walk.day)"""
    return f"least({first_stockout_day}, {curve_length_expr(horizon)})"
