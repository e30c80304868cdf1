"""Active shipment lines, with reports on those being received, held by customs or overdue."""

from datetime import date

from pyspark.sql import DataFrame

from shelfward.functions.identifiers import warehouse_shop_site
from shelfward.functions.sql import all_not_null, literal, total, totals
from shelfward.functions.text import clean_text
from shelfward.operators.relational import attach, union_by_name, aggregate_by
from shelfward.policy import DEFAULT_POLICY, Policy
from shelfward.vocabulary import OFFER_KEY, RECEIVING, SHIPMENT_KEY

_LINE_COLUMNS = (*OFFER_KEY, "qty", "variance")


def clean_lines(shipment_lines: DataFrame) -> DataFrame:
    """Normalize the join keys of shipment lines to match shipments and offers."""
    return shipment_lines.selectExpr(
        "order_id",
        f"{clean_text('shipment_id')} AS shipment_id",
        f"{warehouse_shop_site('warehouse')} AS shop_site",
        *_LINE_COLUMNS[1:],
    )


def join_shipment_lines(shipments: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner join cleaned lines to their shipments."""
    return attach(lines, shipments, SHIPMENT_KEY, "inner")


def active_lines(inspected: DataFrame, lines: DataFrame) -> DataFrame:
    """Return active shipment lines, with one null-padded row for each shipment without lines."""
    # Spark cannot split a skewed key on the nullable side of an outer join, so union an inner join
    # with an anti join instead.
    unmatched_shipments = inspected.join(
        lines.selectExpr(*SHIPMENT_KEY).distinct(), list(SHIPMENT_KEY), "left_anti"
    )
    return union_by_name(
        join_shipment_lines(inspected, lines), unmatched_shipments
    ).selectExpr(
        *SHIPMENT_KEY,
        "handling",
        "status",
        "method",
        *_LINE_COLUMNS,
        "ship_date",
        "arrived_date",
        "eta",
    )


def eta_with_grace_expr(as_of: date, policy: Policy) -> str:
    """Return SQL for a line's ETA, extended once by the grace period if it is overdue."""
    return (
        f"if(eta < {literal(as_of)}, date_add(eta, {policy.overdue_grace_days}), eta)"
    )


def is_credited_expr(as_of: date, policy: Policy) -> str:
    """Return a predicate for recent arrivals whose missing units count as pending receipt."""
    is_recent = f"{_days_since_arrival_expr(as_of)} <= {policy.receiving_credit_days}"
    return f"(status = '{RECEIVING}' AND {is_recent} AND coalesce(variance, 0) > 0)"


def receiving_detail(
    lines: DataFrame, as_of: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return lines being received, flagged ``credited`` if missing units count as sellable."""
    return lines.filter(f"status = '{RECEIVING}'").selectExpr(
        *SHIPMENT_KEY,
        "method",
        *_LINE_COLUMNS,
        "qty - variance AS received",
        "ship_date",
        "eta",
        "arrived_date",
        f"{_days_since_arrival_expr(as_of)} AS age_days",
        f"{is_credited_expr(as_of, policy)} AS credited",
    )


def receiving_summary(
    lines: DataFrame, as_of: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Sum sent, missing and received units by offer and ``credited`` flag."""
    return aggregate_by(
        lines.filter(f"status = '{RECEIVING}' AND {all_not_null(OFFER_KEY)}"),
        [*OFFER_KEY, f"{is_credited_expr(as_of, policy)} AS credited"],
        *totals("qty", "variance"),
        f"{total('qty - variance')} AS received",
    )


def held_lines(lines: DataFrame) -> DataFrame:
    """Return the active lines excluded from supply by a customs hold."""
    return lines.filter("handling = 'held'").drop("handling")


def held_summary(held: DataFrame) -> DataFrame:
    """Sum held units and count distinct shipments per offer."""
    valid_lines = held.filter(all_not_null(OFFER_KEY))
    return aggregate_by(
        valid_lines,
        OFFER_KEY,
        *totals("qty"),
        "count(DISTINCT shipment_id) AS shipments",
    )


def overdue_detail(
    lines: DataFrame, as_of: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return overdue in-transit lines, ``counted`` in the plan if within the grace period."""
    return lines.filter(f"handling = 'moving' AND eta < {literal(as_of)}").selectExpr(
        *SHIPMENT_KEY,
        "status",
        "method",
        *_LINE_COLUMNS,
        "ship_date",
        "eta",
        f"{eta_with_grace_expr(as_of, policy)} AS new_eta",
        f"{eta_with_grace_expr(as_of, policy)} >= {literal(as_of)} AS counted",
    )


def overdue_summary(detail: DataFrame) -> DataFrame:
    """Sum overdue units by offer and ``counted`` flag."""
    valid_lines = detail.filter(all_not_null(OFFER_KEY))
    return aggregate_by(
        valid_lines, [*OFFER_KEY, "counted"], *totals("qty", "variance")
    )


def _days_since_arrival_expr(as_of: date) -> str:
    return f"coalesce(datediff({literal(as_of)}, arrived_date), 0)"
