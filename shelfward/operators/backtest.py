"""Backtest the first week of a plan against actuals."""

from datetime import date

from pyspark.sql import DataFrame

from shelfward.functions.sql import literal, is_in, total
from shelfward.operators.inventory import deduplicate_offer_stock
from shelfward.operators.projection import compute_period_totals
from shelfward.operators.relational import attach, aggregate_by
from shelfward.vocabulary import ITEM_KEY, OFFER_KEY, PICKUP, SHIPPED

# Stock reports contain average daily sales for the preceding seven days.
BACKTEST_DAYS = 7
OUTCOMES = ("hit", "false_alarm", "missed", "in_stock", "unknown")


def late_units(
    inbound: DataFrame, plan_date: date, shipment_headers: DataFrame
) -> DataFrame:
    """Sum the units per offer that were due in the backtest week but are still in transit."""
    arrival_day = f"datediff(eta, {literal(plan_date)})"
    due_lines = inbound.filter(
        f"source = 'shipment' AND {arrival_day} BETWEEN 0 AND {BACKTEST_DAYS - 1}"
    )
    in_transit_orders = shipment_headers.filter(
        is_in("status", [PICKUP, SHIPPED])
    ).select("order_id")
    late_lines = attach(due_lines, in_transit_orders, ["order_id"], "left_semi")
    return aggregate_by(late_lines, OFFER_KEY, f"{total('qty')} AS late_units")


def actual_figures(fba_snapshot: DataFrame, receiving_summary: DataFrame) -> DataFrame:
    """Return actual opening stock and weekly sales per offer from the next week's stock report."""
    credited = receiving_summary.filter("credited").select(*OFFER_KEY, "variance")
    stock = deduplicate_offer_stock(
        fba_snapshot.select("source_row", *OFFER_KEY, "fba_available", "avg_7d")
    )
    return stock.join(credited, list(OFFER_KEY), "left").selectExpr(
        *OFFER_KEY,
        "coalesce(fba_available, 0) + coalesce(variance, 0) AS actual_stock",
        f"{BACKTEST_DAYS} * coalesce(avg_7d, 0) AS actual_sales",
    )


def backtest(outlook: DataFrame) -> DataFrame:
    """Compare planned and actual metrics for each item projected for the full week.

    ``outlook`` must include the per-offer columns from :func:`late_units` and :func:`actual_figures`.

    A stockout predicted for the last day of the week is a ``hit`` if no stock remained, and a
    ``false_alarm`` otherwise. An unpredicted stockout is ``missed``. Other items are ``in_stock``,
    or ``unknown`` if they are absent from the later report.
    """
    return compute_period_totals(
        outlook, BACKTEST_DAYS, "late_units", "actual_stock", "actual_sales"
    ).selectExpr(
        *ITEM_KEY,
        "site",
        "demand AS planned_sales",
        "actual_sales",
        "arrivals AS planned_arrivals",
        "coalesce(late_units, 0) AS late_units",
        "closing AS planned_stock",
        "actual_stock",
        """CASE WHEN actual_stock IS NULL THEN 'unknown'
                WHEN actual_stock <= 0 THEN if(stockout, 'hit', 'missed')
                ELSE if(stockout, 'false_alarm', 'in_stock') END AS verdict""",
    )


def compute_backtest_metrics(items: DataFrame) -> DataFrame:
    """Count items by verdict for each scenario and site.

    ``precision`` is the fraction of predicted stockouts that occurred, and ``recall`` is the
    fraction of actual stockouts that were predicted. Each is null when its denominator is zero.
    """
    count_exprs = (
        f"count_if(verdict = '{verdict}') AS {verdict}" for verdict in OUTCOMES
    )
    return aggregate_by(items, ["scenario", "site"], *count_exprs).selectExpr(
        "*",
        "try_divide(hit, hit + false_alarm) AS precision",
        "try_divide(hit, hit + missed) AS recall",
    )
