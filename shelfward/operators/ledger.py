"""Classify every shipment and transfer line as an expected arrival or an exclusion with a reason.

The inbound tables contain only the rows that pass each rule. The ledger applies the same rules to
the source exports but retains excluded lines, so its unit totals reconcile with the exports.
"""

from datetime import date

from pyspark.sql import DataFrame

from shelfward.functions.sql import all_not_null, literal
from shelfward.operators.lines import eta_with_grace_expr
from shelfward.operators.relational import attach, derive, union_by_name, aggregate_by
from shelfward.operators.shipments import IS_ACTIVE, LIST_LENGTHS_MATCH
from shelfward.policy import DEFAULT_POLICY, Policy
from shelfward.vocabulary import DISPATCHED, OFFER_KEY


def build_shipment_entries(
    lines: DataFrame,
    headers: DataFrame,
    inspected: DataFrame,
    as_of: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build a ledger entry for each cleaned shipment line, with its ``eta`` or ``exclusion``.

    Order-level exclusions are ``no_header``, ``inactive`` and ``unequal_lists``. Shipment-level
    exclusions are ``unlisted`` (not on the order), ``receiving`` and ``held`` (by customs).
    """
    # An order's shipments come from a single header cell. Collect them back into one map per order
    # so that the lines are shuffled only once.
    status_entry = f"struct(shipment_id, struct(handling, {eta_with_grace_expr(as_of, policy)} AS eta))"
    statuses_by_order = aggregate_by(
        inspected,
        ["order_id"],
        f"map_from_entries(collect_list({status_entry})) AS fates",
    )
    orders = derive(headers, active=IS_ACTIVE, pairs_up=LIST_LENGTHS_MATCH)
    joined = attach(
        lines, orders.join(statuses_by_order, "order_id", "left"), ["order_id"]
    )
    return derive(joined, fate="element_at(fates, shipment_id)").selectExpr(
        "'shipment' AS source",
        "order_id AS document_id",
        *OFFER_KEY,
        "qty",
        "fate.eta",
        """CASE WHEN active IS NULL THEN 'no_header' WHEN NOT active THEN 'inactive'
                WHEN NOT pairs_up THEN 'unequal_lists' WHEN fate IS NULL THEN 'unlisted'
                ELSE nullif(fate.handling, 'moving') END AS exclusion""",
    )


def build_reservation_entries(
    transfer_lines: DataFrame, headers: DataFrame, reservations: DataFrame
) -> DataFrame:
    """Build a ledger entry for each undispatched transfer line, with its ``eta`` or ``exclusion``.

    Transfer-level exclusions are ``no_header``, ``inactive`` (no approved reservation for the
    marketplace) and ``stale``. The only line-level exclusion is ``no_qty``.
    """
    transfers = headers.selectExpr("transfer_id", "true AS has_header").join(
        reservations.select("transfer_id", "shop_site", "stale", "eta"),
        "transfer_id",
        "left",
    )
    undispatched = transfer_lines.filter(f"NOT dispatch_status <=> '{DISPATCHED}'")
    return attach(undispatched, transfers, ["transfer_id"]).selectExpr(
        "'reservation' AS source",
        "transfer_id AS document_id",
        *OFFER_KEY,
        "qty",
        "eta",
        """CASE WHEN has_header IS NULL THEN 'no_header' WHEN stale IS NULL THEN 'inactive'
                WHEN stale THEN 'stale' WHEN nvl(qty, 0) <= 0 THEN 'no_qty' END AS exclusion""",
    )


def build_line_ledger(
    shipment_entries: DataFrame,
    reservation_entries: DataFrame,
    dispatched_inbound: DataFrame,
    as_of: date,
) -> DataFrame:
    """Union the lines from all sources and add an ``outcome``: ``due`` if the plan expects them.

    Lines not excluded from the inbound table keep their ``eta``. They still do not count as
    arrivals if the offer has a ``null_key``, or the ETA is missing (``no_eta``) or ``past``.
    """
    dispatched = derive(dispatched_inbound, document_id="transfer_id")
    arrival_status = f"""CASE WHEN NOT {all_not_null(OFFER_KEY)} THEN 'null_key' WHEN eta IS NULL THEN 'no_eta'
                       WHEN eta < {literal(as_of)} THEN 'past' ELSE 'due' END"""
    return union_by_name(shipment_entries, reservation_entries, dispatched).selectExpr(
        "source",
        "document_id",
        "sku",
        "msku",
        "qty",
        f"coalesce(exclusion, {arrival_status}) AS outcome",
        "if(exclusion IS NULL, eta, NULL) AS eta",
    )
