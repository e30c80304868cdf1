"""Transfer orders that have reserved local stock for the marketplace but not left the hub."""

from datetime import date

from pyspark.sql import DataFrame

from shelfward.functions.identifiers import (
    is_fba,
    warehouse_country,
    warehouse_shop_site,
)
from shelfward.functions.sql import literal, totals, fill_nulls_with_zero
from shelfward.functions.text import clean_text, date_in
from shelfward.operators.inventory import IS_RESERVATION
from shelfward.operators.relational import derive_once, aggregate_by
from shelfward.operators.settings import LogisticsSettings
from shelfward.operators.shipments import with_eta
from shelfward.policy import DEFAULT_POLICY, Policy
from shelfward.vocabulary import LEGS


def estimate_reservation_etas(
    transfer_headers: DataFrame,
    settings: LogisticsSettings,
    lanes: DataFrame,
    as_of: date,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """When each reservation would arrive if it left as planned, and whether it is ``stale``.

    No carrier or centre is chosen yet, so reservations use the lanes that leave both blank.
    """
    reservations = transfer_headers.filter(
        f"{IS_RESERVATION} AND {is_fba('to_warehouse')}"
    )
    journeys = reservations.selectExpr(
        "transfer_id",
        "from_warehouse",
        "to_warehouse",
        "pick_status",
        f"{warehouse_shop_site('to_warehouse')} AS shop_site",
        f"{clean_text('shipment_id')} AS shipment_id",
        "method",
        f"{clean_text(warehouse_country('to_warehouse'))} AS country",
        f"{clean_text('method')} AS channel",
        *(f"CAST(NULL AS INT) AS {leg}" for leg in LEGS),
        f"{date_in('planned_ship_text')} AS ship_date",
        f"coalesce(datediff({literal(as_of)}, ship_date), 0) AS age_days",
        f"age_days > {policy.stale_reservation_days} AS stale",
    )
    # As plain constants these would become a filter on the lanes, which could then not be shared
    # with the shipments' join.
    unrouted = derive_once(
        settings.resolve_aliases(journeys, "country"), carrier="''", region="''"
    )
    return with_eta(unrouted, lanes)


def stale_reservations(reservations: DataFrame, transfer_lines: DataFrame) -> DataFrame:
    """Reservations left lying too long to count as inbound, with the units they tie up."""
    contents = aggregate_by(
        transfer_lines.filter("qty > 0"),
        ["transfer_id"],
        "count(*) AS line_count",
        *totals("qty"),
    )
    return (
        reservations.filter("stale")
        .join(contents, "transfer_id", "left")
        .selectExpr(
            "transfer_id",
            "from_warehouse",
            "shop_site",
            "method",
            "pick_status",
            "ship_date",
            "age_days",
            *fill_nulls_with_zero("line_count", "qty"),
            "to_warehouse",
            "shipment_id",
        )
    )
