"""Split marketplace-bound freight orders into shipments and estimate their arrival dates."""

from pyspark.sql import DataFrame

from shelfward.functions.identifiers import is_fba
from shelfward.functions.sql import is_in
from shelfward.functions.text import clean_text, date_in
from shelfward.operators.relational import attach, derive
from shelfward.operators.settings import LogisticsSettings
from shelfward.vocabulary import (
    CANCELLED,
    LANE_KEY,
    LEGS,
    OUTSIDE_US,
    PICKUP,
    RECEIVING,
    SHIPPED,
)

_SHIPMENT_IDS = "split(coalesce(shipment_ids, ''), ',')"
_CENTRES = "split(coalesce(centres, ''), ',')"

# An order stores its shipment IDs and their centres as parallel lists.
LIST_LENGTHS_MATCH = f"size({_SHIPMENT_IDS}) = size({_CENTRES})"

_IS_IN_PROGRESS = is_in("status", [PICKUP, SHIPPED, RECEIVING])
IS_ACTIVE = f"coalesce({_IS_IN_PROGRESS} AND {is_fba('destination')}, false)"


def split_orders(headers: DataFrame) -> DataFrame:
    """Explode orders into one row per order and shipment, cleaning strings and parsing dates.

    Duplicate shipment IDs within an order keep their first centre. Orders with mismatched list
    lengths are dropped. A shipment is ``active`` from pickup until the marketplace has received it.
    """
    orders = headers.filter(LIST_LENGTHS_MATCH).selectExpr(
        "order_id",
        *(
            f"{clean_text(column)} AS {column}"
            for column in ("country", "carrier", "method")
        ),
        "status",
        f"{IS_ACTIVE} AS active",
        f"{date_in('pickup_text')} AS pickup_date",
        f"{date_in('arrived_text')} AS arrived_date",
        f"""sort_array(transform(arrays_zip({_SHIPMENT_IDS}, {_CENTRES}), (pair, i) -> named_struct(
            'shipment_id', {clean_text("pair['0']")}, 'place', i, 'centre', {clean_text("pair['1']")}
        ))) AS pieces""",
    )
    # Duplicate IDs are adjacent in the sorted array, so they can be dropped without a shuffle.
    is_first = "NOT piece.shipment_id <=> get(pieces, i - 1).shipment_id"
    return orders.selectExpr(
        "* EXCEPT (pieces)", f"inline(filter(pieces, (piece, i) -> {is_first}))"
    )


def with_routes(shipments: DataFrame, settings: LogisticsSettings) -> DataFrame:
    """Normalize country and carrier names, and add the centre's ``region``.

    Only US centres have regions. The region is null for a US centre missing from the settings.
    """
    normalized = settings.resolve_aliases(shipments, "country", "carrier")
    return settings.look_up(normalized, "regions", "centre", "region").selectExpr(
        "order_id",
        "shipment_id",
        "centre",
        "country",
        f"if(country = 'US', region, '{OUTSIDE_US}') AS region",
        "carrier",
        "method",
        "status",
        "active",
        "pickup_date",
        "arrived_date",
    )


def with_eta(journeys: DataFrame, lanes: DataFrame) -> DataFrame:
    """Compute ``eta`` as ``ship_date`` plus all three legs, using lane defaults for missing legs.

    The ``eta`` is null if the ship date or any leg duration is still null.
    """
    lane_defaults = lanes.selectExpr(
        *LANE_KEY, f"struct({', '.join(LEGS)}) AS standard"
    )
    duration_exprs = [f"coalesce({leg}, standard.{leg})" for leg in LEGS]
    return attach(journeys, lane_defaults, LANE_KEY).selectExpr(
        f"* EXCEPT (standard, {', '.join(LEGS)})",
        *(f"{expression} AS {leg}" for leg, expression in zip(LEGS, duration_exprs)),
        f"date_add(ship_date, {' + '.join(duration_exprs)}) AS eta",
    )


def shipment_etas(
    shipments: DataFrame, milestones: DataFrame, lanes: DataFrame
) -> DataFrame:
    """Return the active shipments with their ETAs.

    Tracking data takes precedence over the order, because the forwarder may have changed the route.
    """
    tracking = milestones.selectExpr(
        "shipment_id", "carrier AS tracked_carrier", "channel", "intake_date", *LEGS
    )
    routed = attach(shipments.filter("active"), tracking, ["shipment_id"]).selectExpr(
        "* EXCEPT (carrier, tracked_carrier, channel, intake_date)",
        "tracked_carrier IS NOT NULL AS tracked",
        "coalesce(tracked_carrier, carrier) AS carrier",
        "coalesce(channel, method) AS channel",
        "coalesce(intake_date, pickup_date) AS ship_date",
    )
    return with_eta(routed, lanes)


def with_handling(shipments: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``handling``, which classifies active shipments as receiving, held or moving.

    A shipment that the marketplace is already receiving has cleared customs, and a hold takes
    precedence over an ETA override, so only moving shipments get an ``override_eta``.
    """
    handling_expr = f"CASE WHEN status = '{RECEIVING}' THEN 'receiving' WHEN held THEN 'held' ELSE 'moving' END"
    return attach(shipments, rules, ["shipment_id"]).selectExpr(
        "* EXCEPT (held, override_eta)",
        f"{handling_expr} AS handling",
        f"if({handling_expr} = 'moving', override_eta, NULL) AS override_eta",
    )


def apply_inspections(etas: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``handling`` and apply the ETA overrides from customs inspections."""
    return derive(with_handling(etas, rules), eta="coalesce(override_eta, eta)")


def filter_picked_up_shipments(shipments: DataFrame) -> DataFrame:
    """Return current and historical shipments that have a pickup date and were not cancelled."""
    return shipments.filter(f"pickup_date IS NOT NULL AND NOT status <=> '{CANCELLED}'")
