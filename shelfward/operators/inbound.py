"""Normalize marketplace-bound shipment, reservation and dispatched lines to one inbound schema."""

from datetime import date

from pyspark.sql import DataFrame

from shelfward.functions.identifiers import PLATFORM_PREFIX, fba_warehouse
from shelfward.operators.lines import eta_with_grace_expr
from shelfward.operators.relational import attach
from shelfward.policy import DEFAULT_POLICY, Policy
from shelfward.vocabulary import (
    DISPATCH_WITHOUT_SHIPMENT,
    DISPATCHED,
    MODE_CODES,
    NOT_DISPATCHED,
    OFFER_KEY,
    RESERVATION_WITHOUT_ORDER,
    RESERVATION_WITHOUT_SHIPMENT,
    SHIPPED,
    TRANSFER_ORDER_PREFIX,
)

_INBOUND_COLUMNS = (
    *OFFER_KEY,
    "qty",
    "eta",
    "ship_date",
    "status",
    "method",
    "shipment_id",
    "order_id",
    "transfer_id",
)


def build_shipment_inbound(
    lines: DataFrame, as_of: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return in-transit shipment lines. Overdue lines get a grace period and are kept even past it."""
    return _to_inbound_schema(
        lines.filter("handling = 'moving'"),
        "shipment",
        eta=eta_with_grace_expr(as_of, policy),
        transfer_id="CAST(NULL AS STRING)",
    )


def reservation_inbound(
    reservations: DataFrame, transfer_lines: DataFrame
) -> DataFrame:
    """Return lines for non-stale reservations, using the shipment ID as the order ID."""
    lines = transfer_lines.filter("qty > 0").selectExpr(
        "transfer_id", "sku", "msku", "qty"
    )
    return _to_inbound_schema(
        attach(lines, reservations.filter("NOT stale"), ["transfer_id"], "inner"),
        "reservation",
        status=f"'{NOT_DISPATCHED}'",
        shipment_id=f"if(shipment_id = '', '{RESERVATION_WITHOUT_SHIPMENT}', shipment_id)",
        order_id=f"if(shipment_id = '', '{RESERVATION_WITHOUT_ORDER}', shipment_id)",
    )


def dispatched_inbound(
    transfer_headers: DataFrame,
    transfer_lines: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return dispatched transfer lines. They are untracked, so ETAs use a fixed lead time."""
    lines = transfer_lines.filter(f"dispatch_status = '{DISPATCHED}'").selectExpr(
        "transfer_id",
        f"replace(platform_site, '{PLATFORM_PREFIX}', '') AS shop_site",
        "sku",
        "msku",
        "qty",
        "method",
    )
    ship_dates = transfer_headers.selectExpr(
        "transfer_id", "dispatched_on AS ship_date"
    )
    is_air = f"method = '{MODE_CODES['air']}'"
    lead_time = (
        f"if({is_air}, {policy.dispatched_air_days}, {policy.dispatched_other_days})"
    )
    return _to_inbound_schema(
        attach(lines, ship_dates, ["transfer_id"]),
        "dispatched",
        eta=f"date_add(ship_date, {lead_time})",
        status=f"'{SHIPPED}'",
        shipment_id=f"'{DISPATCH_WITHOUT_SHIPMENT}'",
        order_id=f"concat('{TRANSFER_ORDER_PREFIX}', transfer_id)",
    )


def _to_inbound_schema(df: DataFrame, source: str, **column_exprs: str) -> DataFrame:
    return df.selectExpr(
        f"'{source}' AS source",
        f"{fba_warehouse('shop_site')} AS warehouse",
        *(
            f"{column_exprs.get(column, column)} AS {column}"
            for column in _INBOUND_COLUMNS
        ),
    )
