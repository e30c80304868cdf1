"""Data quality checks. Each returns the failing rows so they can be fixed at the source."""

from pyspark.sql import DataFrame

from shelfward.functions.identifiers import tracked_shipment_id
from shelfward.functions.quantities import round_quantity
from shelfward.functions.sql import all_not_null, total, totals
from shelfward.operators.demand import HAS_SHARES
from shelfward.operators.inventory import with_freight_mode
from shelfward.operators.logistics import parse_inspections
from shelfward.operators.relational import (
    attach,
    attach_sparse,
    derive,
    find_duplicate_rows,
    union_by_name,
    aggregate_by,
)
from shelfward.operators.settings import LogisticsSettings
from shelfward.operators.shipments import LIST_LENGTHS_MATCH
from shelfward.vocabulary import (
    ITEM_KEY,
    LANE_KEY,
    LEG_NAMES,
    LEGS,
    LISTING_KEY,
    MILESTONES,
    SHIPMENT_KEY,
    SHOP_OFFER_KEY,
    YES,
)

# Tolerance around 1 for the sum of a listing's shares, since planners round them manually.
SHARE_TOTAL_RANGE = (0.98, 1.02)

_CONFLICT_KEY = ("source", "scenario", *SHOP_OFFER_KEY)


def catalog_duplicates(catalog: DataFrame) -> DataFrame:
    """Return all catalog rows with a duplicate shop and MSKU key."""
    return find_duplicate_rows(catalog, SHOP_OFFER_KEY).selectExpr(
        "source_row", *SHOP_OFFER_KEY, "fnsku", "copies"
    )


def tracking_duplicates(tracking_log: DataFrame) -> DataFrame:
    """Return all tracking rows with a duplicate shipment ID; ``is_first`` flags the row in use."""
    with_shipment_id = tracking_log.selectExpr(
        "*", f"{tracked_shipment_id('raw_id')} AS shipment_id"
    )
    return find_duplicate_rows(
        with_shipment_id, ["shipment_id"], "min(source_row) AS first_row"
    ).selectExpr(
        "source_row",
        "shipment_id",
        "raw_id",
        "carrier",
        "channel",
        *(f"{milestone}_text" for milestone in MILESTONES),
        "copies",
        "source_row = first_row AS is_first",
    )


def unmapped_freight_methods(
    transfer_lines: DataFrame, settings: LogisticsSettings
) -> DataFrame:
    """Return usage totals for methods with no freight mode, across transfers of any status."""
    return aggregate_by(
        with_freight_mode(transfer_lines, settings).filter("mode IS NULL"),
        ["method"],
        "count(*) AS line_count",
        "count(DISTINCT transfer_id) AS transfers",
        *totals("qty"),
    )


def warehouse_map_drift(own_stock: DataFrame, settings: LogisticsSettings) -> DataFrame:
    """Return overseas warehouses that have stock rows but no site mapping, or vice versa."""
    stock_counts = aggregate_by(
        own_stock.filter("kind = 'overseas'"), ["warehouse"], "count(*) AS stock_rows"
    )
    site_mapping = settings.sheet("warehouse_sites", "warehouse", "site").filter(
        "site IS NOT NULL"
    )
    return (
        stock_counts.join(site_mapping, "warehouse", "full")
        .filter("site IS NULL OR stock_rows IS NULL")
        .selectExpr(
            "warehouse",
            "if(site IS NULL, 'unmapped', 'unstocked') AS problem",
            "coalesce(stock_rows, 0) AS stock_rows",
        )
    )


def unequal_order_lists(shipment_headers: DataFrame) -> DataFrame:
    """Return orders excluded from supply because their shipment and centre lists differ in length."""
    return shipment_headers.filter(f"NOT {LIST_LENGTHS_MATCH}").selectExpr(
        "order_id", "status", "destination", "shipment_ids", "centres"
    )


def missing_regions(shipments: DataFrame) -> DataFrame:
    """Return active US shipments whose centre has no region, which the lane lookup requires."""
    return shipments.filter("active AND country = 'US' AND region IS NULL").selectExpr(
        *SHIPMENT_KEY, "centre", "status", "carrier", "method", "pickup_date"
    )


def missing_lead_times(
    etas: DataFrame, reservations: DataFrame, rules: DataFrame
) -> DataFrame:
    """List the legs with neither a tracked nor a standard lead time, per shipment or reservation.

    Shipments with a customs ETA override and stale reservations need no estimate and are excluded.
    """
    has_missing_leg = f"NOT {all_not_null(LEGS)}"
    missing_leg_names = ", ".join(
        f"if({leg} IS NULL, '{name}', NULL)" for leg, name in LEG_NAMES.items()
    )

    def to_report_schema(df: DataFrame, source: str, id_column: str) -> DataFrame:
        return df.selectExpr(
            f"'{source}' AS source",
            f"{id_column} AS document_id",
            "shipment_id",
            *LANE_KEY,
            f"concat_ws(',', {missing_leg_names}) AS missing_legs",
        )

    eta_overrides = rules.filter("override_eta IS NOT NULL")
    without_override = attach(
        etas.filter(has_missing_leg), eta_overrides, ["shipment_id"], "left_anti"
    )
    return union_by_name(
        to_report_schema(without_override, "shipment", "order_id"),
        to_report_schema(
            reservations.filter(f"NOT stale AND {has_missing_leg}"),
            "reservation",
            "transfer_id",
        ),
    )


def missing_override_dates(inspections: DataFrame) -> DataFrame:
    """Return inspection entries that mark a shipment as inbound but have no override ETA."""
    return (
        parse_inspections(inspections)
        .filter(f"answer = '{YES}' AND override_eta IS NULL")
        .selectExpr("source_row", "shipment_id", "raw_id", "override_text")
    )


def find_ambiguous_offers(items: DataFrame) -> DataFrame:
    """Return offers that map to multiple SKUs within a scenario, each with its ``first_row``."""
    sku_counts = aggregate_by(
        items,
        ["scenario", *SHOP_OFFER_KEY],
        "count(*) AS sku_count",
        "min(source_row) AS first_row",
    )
    return sku_counts.filter("sku_count > 1")


def plan_key_conflicts(
    ambiguous_offers: DataFrame, receiving_summary: DataFrame
) -> DataFrame:
    """Return offers with multiple SKUs, which cannot be joined one-to-one when comparing plans.

    ``source`` is ``plan`` for the supplied :func:`find_ambiguous_offers` output, or ``receiving``
    for uncredited receiving lines. Each row holds a ``sku_count`` rather than a list, so it stays
    small regardless of the number of SKUs.
    """
    conflicts = union_by_name(
        derive(ambiguous_offers, source="'plan'"),
        derive(
            find_ambiguous_offers(_get_uncredited_receipts(receiving_summary)),
            source="'receiving'",
        ),
    )
    return conflicts.select(*_CONFLICT_KEY, "sku_count")


def conflicting_skus(
    conflicts: DataFrame, items: DataFrame, receiving_summary: DataFrame
) -> DataFrame:
    """Expand :func:`plan_key_conflicts` to one row per SKU, keeping skewed offers distributed."""
    all_skus = union_by_name(
        derive(items.select(*ITEM_KEY), source="'plan'"),
        derive(
            _get_uncredited_receipts(receiving_summary).select(*ITEM_KEY),
            source="'receiving'",
        ),
    )
    matched_skus = attach_sparse(all_skus, conflicts, _CONFLICT_KEY, "inner")
    return matched_skus.select(*_CONFLICT_KEY, "sku", "sku_count")


def with_sku_lists(skus: DataFrame) -> DataFrame:
    """Aggregate :func:`conflicting_skus` into one human-readable ``skus`` string per offer.

    Lists are never truncated, so each must fit in a single task. No job depends on this output.
    """
    sku_list_expr = "array_join(sort_array(collect_list(sku)), ';') AS skus"
    return aggregate_by(skus, [*_CONFLICT_KEY, "sku_count"], sku_list_expr)


def audit_share_sums(items: DataFrame) -> DataFrame:
    """Return listings whose shares are missing or do not sum to 1, which misstates demand."""
    min_total, max_total = SHARE_TOTAL_RANGE
    return aggregate_by(
        items,
        LISTING_KEY,
        "count(*) AS item_count",
        f"count_if(NOT {HAS_SHARES}) AS null_shares",
        f"{round_quantity(total('style_share * sku_share'))} AS share_total",
    ).filter(
        f"share_total NOT BETWEEN {min_total}D AND {max_total}D OR null_shares > 0"
    )


def _get_uncredited_receipts(receiving_summary: DataFrame) -> DataFrame:
    return derive(
        receiving_summary.filter("NOT credited"), scenario="''", source_row="0"
    )
