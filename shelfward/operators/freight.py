"""Calculate the units to ship by express, air and sea to cover an item's stockouts."""

from pyspark.sql import DataFrame

from shelfward.functions.quantities import sum_whole_units
from shelfward.functions.sql import record
from shelfward.operators.demand import demand_between_expr
from shelfward.operators.relational import derive_once
from shelfward.vocabulary import DO_NOT_SHIP, MODES

TOTAL_NEED = f"({' + '.join(MODES)})"
MAY_SHIP = f"NOT ship_policy <=> '{DO_NOT_SHIP}'"

# Inclusive day range that each mode covers for the stockout interval `run`. Each day is assigned
# to the cheapest mode that arrives in time. As a safety margin, cover extends through
# `run.end_day`, the first day back in stock, plus one day if only express is used. A stockout that
# starts before express could arrive and ends before air could is not worth a shipment.
_MODE_DAY_RANGES = {
    "express": (
        "greatest(run.first_day, express_day + 1L)",
        """CASE WHEN run.end_day > air_day THEN air_day
                WHEN run.first_day > express_day THEN run.end_day + 1
                ELSE -1 END""",
    ),
    "air": (
        "greatest(run.first_day, air_day + 1L)",
        "least(run.end_day, sea_day)",
    ),
    "sea": (
        "if(run.first_day > greatest(air_day, sea_day), run.first_day, sea_day + 1L)",
        "if(run.end_day > air_day, run.end_day, -1)",
    ),
}


def with_freight_needs(projected_items: DataFrame) -> DataFrame:
    """Add ``express``, ``air`` and ``sea`` columns with the demand each mode must cover.

    Demand is summed across all of an item's stockouts before conversion to whole units.
    """
    return derive_once(
        projected_items,
        **{mode: _stockout_demand_expr(*_MODE_DAY_RANGES[mode]) for mode in MODES},
    )


def _stockout_demand_expr(first_day: str, last_day: str) -> str:
    period = record(
        first_day=f"int(least({first_day}, curve_days))",
        end_day=f"int(least({last_day} + 1L, curve_days))",
    )
    period_demand = demand_between_expr("steps", "period.first_day", "period.end_day")
    return sum_whole_units(
        f"transform(stockouts, run -> {period})", "period", period_demand
    )
