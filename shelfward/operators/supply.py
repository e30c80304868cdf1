"""Compute each offer's supply: opening stock on the run date and subsequent arrivals.

Supply is aggregated from *movements*: rows with an offer key, ``status``, ``eta`` and ``qty``. Each
inbound line is a movement. Credited units are also movements, with status "receiving" and no ETA
because they have already arrived.
"""

from datetime import date

from pyspark.sql import DataFrame

from shelfward.functions.sql import all_not_null, literal, total, totals
from shelfward.operators.lines import eta_with_grace_expr, is_credited_expr
from shelfward.operators.relational import derive, union_by_name, aggregate_by
from shelfward.policy import DEFAULT_POLICY, Policy
from shelfward.vocabulary import NOT_DISPATCHED, OFFER_KEY, PICKUP, RECEIVING, SHIPPED

_MOVEMENT_COLUMNS = (*OFFER_KEY, "status", "eta", "qty")
_STATUS_BY_COLUMN = {
    "credited_variance": RECEIVING,
    "shipped": SHIPPED,
    "reserved": NOT_DISPATCHED,
    "pickup": PICKUP,
}


def build_movements_from_published(
    inbound: DataFrame, receiving_summary: DataFrame
) -> DataFrame:
    """Build movements from the tables published by the inbound job."""
    credited = receiving_summary.filter("credited").selectExpr(
        *OFFER_KEY, f"'{RECEIVING}' AS status", "variance AS qty"
    )
    return union_by_name(inbound.selectExpr(*_MOVEMENT_COLUMNS), credited)


def build_movements_from_lines(
    lines: DataFrame,
    transfer_inbound: DataFrame,
    as_of: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build the movements of :func:`build_movements_from_published` in one pass over active lines."""
    is_moving = "handling = 'moving'"
    shipment_movements = lines.filter(
        f"{is_moving} OR {is_credited_expr(as_of, policy)}"
    ).selectExpr(
        *OFFER_KEY,
        "status",
        f"if({is_moving}, {eta_with_grace_expr(as_of, policy)}, NULL) AS eta",
        f"if({is_moving}, qty, variance) AS qty",
    )
    return union_by_name(
        shipment_movements, transfer_inbound.selectExpr(*_MOVEMENT_COLUMNS)
    )


def filter_movements_within_days(
    movements: DataFrame, as_of: date, days: int
) -> DataFrame:
    """Keep movements that count towards opening stock or arrive in the first ``days`` days."""
    day_offset = f"datediff(eta, {literal(as_of)})"
    return movements.filter(
        f"status = '{RECEIVING}' OR {day_offset} BETWEEN 0 AND {days - 1}"
    )


def build_arrival_schedule(inbound: DataFrame, as_of: date) -> DataFrame:
    """Sum units by offer and ETA. ``day`` is the offset from the run date and may be negative."""
    keys = [*OFFER_KEY, "eta"]
    return aggregate_by(
        inbound.filter(all_not_null(keys)),
        keys,
        f"datediff(eta, {literal(as_of)}) AS day",
        *totals("qty"),
    )


def inbound_totals(movements: DataFrame, as_of: date) -> DataFrame:
    """Aggregate movements per offer into units by status, ``arriving`` and ``arrivals``.

    ``arriving`` sums all units with an ETA, including overdue ones. ``arrivals`` maps each day from
    the run date onward to the units due that day, so its size is bounded by the date range.
    """
    status_exprs = {
        name: total("qty", f"status = '{code}'")
        for name, code in _STATUS_BY_COLUMN.items()
    }
    daily_totals = aggregate_by(
        movements.filter(all_not_null(OFFER_KEY)),
        [*OFFER_KEY, f"datediff(eta, {literal(as_of)}) AS day"],
        *totals("qty"),
        *(f"{expression} AS {name}" for name, expression in status_exprs.items()),
        f"bool_or(status != '{RECEIVING}') AS has_inbound",
    )
    return aggregate_by(
        daily_totals,
        OFFER_KEY,
        f"{total('qty', 'day IS NOT NULL')} AS arriving",
        "map_from_entries(collect_list(struct(day, qty)) FILTER (WHERE day >= 0)) AS arrivals",
        *totals(*_STATUS_BY_COLUMN),
        "bool_or(has_inbound) AS has_inbound",
    )


def build_item_supply(stock: DataFrame, inbound: DataFrame) -> DataFrame:
    """Compute supply for every offer with inbound lines or a stock row (at most one per offer).

    ``opening`` is available plus credited stock. It is null without a stock row, to distinguish
    unknown stock from zero stock.
    """
    offers = _prepare_stock(stock).join(inbound, list(OFFER_KEY), "full")
    return _with_opening_stock(
        offers.filter("fba_available IS NOT NULL OR has_inbound")
    )


def with_supply(items: DataFrame, stock: DataFrame, inbound: DataFrame) -> DataFrame:
    """Add the :func:`build_item_supply` columns to items (one row per offer and scenario)."""
    items_with_stock = items.join(_prepare_stock(stock), list(OFFER_KEY), "left")
    return _with_opening_stock(items_with_stock.join(inbound, list(OFFER_KEY), "left"))


def _prepare_stock(stock: DataFrame) -> DataFrame:
    return derive(
        stock.drop("site", "source_row"), fba_available="coalesce(fba_available, 0)"
    )


def _with_opening_stock(offers: DataFrame) -> DataFrame:
    return derive(
        offers,
        opening="fba_available + coalesce(credited_variance, 0)",
        credited_variance="if(fba_available IS NULL, 0, coalesce(credited_variance, 0))",
        arrivals="coalesce(arrivals, map())",
        **{
            name: f"coalesce({name}, 0)"
            for name in ("arriving", "shipped", "reserved", "pickup")
        },
    )
