"""Project stockouts and lost sales for each item.

The model is daily: arrivals are added, demand is fulfilled, and unmet demand is lost rather than
backordered. Between rate changes and arrivals, stock changes linearly until it reaches zero. Each
item's horizon therefore splits into a few *spans*, each solved in closed form within the item's
row. This avoids exploding to daily rows, sorting and shuffling.

The operators take an *outlook*: items joined to their listing's demand curve and offer's supply.
"""

from datetime import date

from pyspark.sql import DataFrame

from shelfward.functions.quantities import (
    ROUNDING_EPSILON,
    round_quantity,
    sum_whole_units,
    whole_units,
)
from shelfward.functions.sql import empty_array, literal, record
from shelfward.operators.demand import HAS_SHARES, item_share_expr
from shelfward.operators.relational import derive, derive_once
from shelfward.vocabulary import ITEM_KEY, NO_STOCKOUT

# Items missing a stock row or a share cannot be projected, so they get no recommendation.
IS_PROJECTABLE = f"(opening IS NOT NULL AND {HAS_SHARES})"

RISK_COLUMNS = (
    "missing_input",
    "stockout_days",
    "first_stockout_day",
    "lost_units",
    "episodes",
    "episode_text",
)

# A span covers [`span.first_day`, `span_end`) at `span.rate` units per day. `span.stock` is the
# previous span's closing stock plus new arrivals. Only this value can be negative, and any deficit
# is written off on the first day, so the linear segment starts from that day's closing stock.
_FIRST_DAY_BALANCE = "(span.stock - span.rate)"
_LINEAR_START_BALANCE = f"greatest(0D, {_FIRST_DAY_BALANCE})"
_LINEAR_END_BALANCE = (
    f"({_LINEAR_START_BALANCE} - (span_end - span.first_day - 1) * span.rate)"
)
_STARTS_OUT_OF_STOCK = f"{_FIRST_DAY_BALANCE} < {ROUNDING_EPSILON}"
_ENDS_OUT_OF_STOCK = f"{_LINEAR_END_BALANCE} < {ROUNDING_EPSILON}"
SPAN_HAS_STOCKOUT = f"({_STARTS_OUT_OF_STOCK} OR {_ENDS_OUT_OF_STOCK})"
SPAN_CLOSING_STOCK = f"greatest(0D, {_LINEAR_END_BALANCE})"
SPAN_LOST_UNITS = (
    f"(greatest(0D, -{_FIRST_DAY_BALANCE}) + greatest(0D, -{_LINEAR_END_BALANCE}))"
)
SPAN_RECORDS = "span.notes"

_STOCKOUT_SCHEMA = "first_day INT, end_day INT, lost DOUBLE"
_EPISODE_TEXT_TEMPLATE = "concat_ws('|', {start_date} || '   ' || {end_date}, {days}, {lost_units}, {start_day})"


def fold_spans(
    outlook: DataFrame,
    output_column: str,
    record_schema: str,
    record_expr: str,
    where: str = "true",
    result: str = SPAN_RECORDS,
) -> DataFrame:
    """Fold over each item's spans in order, collecting ``record_expr`` for those matching ``where``.

    Each record is a struct with ``record_schema``. The added ``output_column`` holds the
    :data:`SPAN_RECORDS` array or a ``result`` derived from it. Unprojectable items have no spans.
    """
    span_boundaries = (
        "array_union(steps.first_day, array_append(map_keys(arrivals), curve_days))"
    )
    prepared = derive_once(
        outlook,
        _cuts=f"sort_array({span_boundaries})",
        _rate_from="map_from_arrays(steps.first_day, steps.rate)",
    )

    def build_span_state(
        day: str, previous_rate: str, carried_stock: str, records: str
    ) -> str:
        return record(
            first_day=day,
            rate=f"coalesce({item_share_expr(f'element_at(_rate_from, {day})')}, {previous_rate})",
            stock=f"{carried_stock} + coalesce(element_at(arrivals, {day}), 0)",
            notes=records,
        )

    span_count = f"if({IS_PROJECTABLE}, int(array_position(_cuts, curve_days)) - 1, 0)"
    updated_records = (
        f"if({where}, array_append({SPAN_RECORDS}, {record_expr}), {SPAN_RECORDS})"
    )
    fold_expr = f"""aggregate(
        slice(_cuts, 2, {span_count}),
        {build_span_state("0", "0D", "double(opening)", empty_array(record_schema))},
        (span, span_end) -> {build_span_state("span_end", "span.rate", SPAN_CLOSING_STOCK, updated_records)},
        span -> {result})"""
    return derive_once(prepared, **{output_column: fold_expr}).drop(
        "_cuts", "_rate_from"
    )


def with_stockouts(outlook: DataFrame) -> DataFrame:
    """Add ``stockouts``: maximal intervals of days with no closing stock, and their ``lost`` units.

    A stockout covers a whole span, the end of it or, if returns exceed sales, the start of it.
    Contiguous stockout intervals from adjacent spans are then merged.
    """
    zero_crossing = f"({_LINEAR_START_BALANCE} - {ROUNDING_EPSILON}) / span.rate"
    stockout_interval = record(
        first_day=f"span.first_day + if({_STARTS_OUT_OF_STOCK}, 0, int(floor({zero_crossing})) + 1)",
        end_day=f"if({_ENDS_OUT_OF_STOCK}, span_end, span.first_day + int(ceil({zero_crossing})))",
        lost=SPAN_LOST_UNITS,
    )
    last_interval = "try_element_at(runs, -1)"
    extended_interval = record(
        first_day=f"{last_interval}.first_day",
        end_day="next.end_day",
        lost=f"{last_interval}.lost + next.lost",
    )
    merged_intervals = f"""aggregate({SPAN_RECORDS}, {empty_array(_STOCKOUT_SCHEMA)}, (runs, next) -> if(
        {last_interval}.end_day = next.first_day,
        array_append(slice(runs, 1, size(runs) - 1), {extended_interval}),
        array_append(runs, next)))"""
    return fold_spans(
        outlook,
        "stockouts",
        _STOCKOUT_SCHEMA,
        stockout_interval,
        where=SPAN_HAS_STOCKOUT,
        result=merged_intervals,
    )


def build_daily_projection(outlook: DataFrame) -> DataFrame:
    """Explode the projection to one row per item and day."""
    spans = fold_spans(
        outlook,
        "spans",
        "first_day INT, end_day INT, rate DOUBLE, balance DOUBLE",
        record(
            first_day="span.first_day",
            end_day="span_end",
            rate="span.rate",
            balance=_FIRST_DAY_BALANCE,
        ),
    )
    daily_rows = spans.selectExpr(*ITEM_KEY, "arrivals", "inline(spans)").selectExpr(
        "*", "explode(sequence(first_day, end_day - 1)) AS day"
    )
    previous_closing = (
        "greatest(0D, greatest(0D, balance) - (day - first_day - 1) * rate)"
    )
    return derive(
        daily_rows, balance=f"if(day = first_day, balance, {previous_closing} - rate)"
    ).selectExpr(
        *ITEM_KEY,
        "day",
        "rate AS demand",
        "if(day = first_day, coalesce(element_at(arrivals, day), 0), 0) AS arrivals",
        f"{round_quantity('if(balance > 0, balance, 0)')} AS closing",
        f"{round_quantity('if(balance < 0, -balance, 0)')} AS lost",
        f"balance < {ROUNDING_EPSILON} AS stockout",
    )


def compute_period_totals(
    outlook: DataFrame, period_days: int, *passthrough_columns: str
) -> DataFrame:
    """Sum ``demand`` and ``arrivals`` over the first ``period_days`` for items projected that far.

    ``closing`` and ``stockout`` refer to the last day of the period. ``passthrough_columns`` are
    additional outlook columns to include in the result.
    """
    eligible_items = outlook.filter(f"{IS_PROJECTABLE} AND curve_days >= {period_days}")
    spans = fold_spans(
        derive(eligible_items, curve_days=str(period_days)),
        "spans",
        "demand DOUBLE, arrivals BIGINT, closing DOUBLE, stockout BOOLEAN",
        record(
            demand="span.rate * (span_end - span.first_day)",
            arrivals="coalesce(element_at(arrivals, span.first_day), 0)",
            closing=SPAN_CLOSING_STOCK,
            stockout=_ENDS_OUT_OF_STOCK,
        ),
    )
    return spans.selectExpr(
        *ITEM_KEY,
        "site",
        *passthrough_columns,
        "aggregate(spans.demand, 0D, (total, units) -> total + units) AS demand",
        "aggregate(spans.arrivals, 0L, (total, units) -> total + units) AS arrivals",
        f"{round_quantity('element_at(spans, -1).closing')} AS closing",
        "element_at(spans, -1).stockout AS stockout",
    )


def episode_field_exprs(episode: str, as_of: date) -> dict[str, str]:
    """Return SQL for the dates, duration and whole units lost of one ``stockouts`` element."""
    return {
        "start_day": f"{episode}.first_day",
        "days": f"{episode}.end_day - {episode}.first_day",
        "start_date": f"date_add({literal(as_of)}, {episode}.first_day)",
        "end_date": f"date_add({literal(as_of)}, {episode}.end_day - 1)",
        "lost_units": whole_units(f"{episode}.lost"),
    }


def explode_stockout_episodes(projected: DataFrame, as_of: date) -> DataFrame:
    """Return one row per item and stockout episode, numbered from 1."""
    field_exprs = episode_field_exprs("run", as_of)
    return projected.selectExpr(
        *ITEM_KEY, "posexplode(stockouts) AS (place, run)"
    ).selectExpr(
        *ITEM_KEY,
        "place + 1 AS episode",
        *(f"{expr} AS {name}" for name, expr in field_exprs.items()),
    )


def with_stockout_risk(projected: DataFrame, as_of: date) -> DataFrame:
    """Add the :data:`RISK_COLUMNS`, which summarize an item's stockouts.

    For items with no stockout, ``first_stockout_day`` is the length of the demand curve.
    """
    episode_text = _EPISODE_TEXT_TEMPLATE.format(**episode_field_exprs("run", as_of))
    episode_texts = f"transform(stockouts, run -> {episode_text})"
    return projected.selectExpr(
        "*",
        f"NOT {IS_PROJECTABLE} AS missing_input",
        "aggregate(stockouts, 0, (n, run) -> n + run.end_day - run.first_day) AS stockout_days",
        "coalesce(get(stockouts, 0).first_day, curve_days) AS first_stockout_day",
        f"{sum_whole_units('stockouts', 'run', 'run.lost')} AS lost_units",
        "size(stockouts) AS episodes",
        f"if(size(stockouts) = 0, '{NO_STOCKOUT}', array_join({episode_texts}, '|')) AS episode_text",
    )
