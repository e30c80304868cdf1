"""Inventory positions on the run date for the marketplace, local hubs and overseas warehouses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfward.functions.identifiers import (
    is_fba,
    owner_shop_site,
    owner_site,
    warehouse_shop_site,
)
from shelfward.functions.sql import (
    all_not_null,
    contains_any,
    identifier,
    literal,
    total,
    totals,
    fill_nulls_with_zero,
)
from shelfward.operators.relational import (
    attach,
    derive,
    deduplicate_by_key,
    union_by_name,
    aggregate_by,
)
from shelfward.operators.settings import LogisticsSettings
from shelfward.policy import DEFAULT_POLICY, Policy
from shelfward.vocabulary import (
    APPROVED,
    MODE_CODES,
    NOT_DISPATCHED,
    OFFER_KEY,
    PICKED,
    POOLS,
    SHARED,
    SHOP_OFFER_KEY,
)

# A transfer reserves stock from approval until it is dispatched from the hub.
IS_RESERVATION = f"(approval = '{APPROVED}' AND dispatch_status = '{NOT_DISPATCHED}')"

SALES_AVERAGES = ("avg_7d", "avg_15d", "avg_30d")
RESERVED_BY_MODE = tuple(f"reserved_{mode}" for mode in MODE_CODES)

_LONG_TERM_AGE_COLUMNS = ("age_271_330", "age_331_365", "age_over_365")


def normalize_fba_stock(
    fba_stock: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the replenishable FBA stock rows, keyed by shop and site."""
    is_replenishable = (
        f"NOT contains(warehouse, {literal(policy.ignored_fba_marker)})"
        f" AND (msku IS NULL OR NOT contains(msku, {literal(policy.resale_marker)}))"
    )
    keyed = derive(
        fba_stock.filter(is_replenishable), shop_site=warehouse_shop_site("warehouse")
    )
    return keyed.selectExpr(
        "source_row",
        "snapshot_date",
        "right(shop_site, 2) AS site",
        *OFFER_KEY,
        "inbound_processing + inbound_shipped AS sent",
        "inbound_receiving AS receiving",
        "centre_transfer",
        "centre_processing",
        "sellable",
        "available AS fba_available",
        " + ".join(f"coalesce({age}, 0)" for age in _LONG_TERM_AGE_COLUMNS)
        + " AS long_term",
        *SALES_AVERAGES,
    )


def deduplicate_offer_stock(stock: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the first stock row per offer and ``extra_keys``, dropping incomplete offer keys."""
    return deduplicate_by_key(
        stock.filter(all_not_null(OFFER_KEY)), [*OFFER_KEY, *extra_keys]
    )


def normalize_product_stock(
    product_stock: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the seller's own stock, net of reservations and classified by warehouse ``kind``.

    Stock cannot ship from the factory, so factory rows are merged into the hub rows for the same
    owner and product: open purchases count as ``produced`` and in-transit units add to the hub's.
    """
    # Shared stock has no MSKU, so use a struct as a null-safe join key.
    keyed = derive(product_stock, _holding="struct(platform_site, sku, msku)")
    factory_totals = aggregate_by(
        keyed.filter(f"warehouse = {literal(policy.factory_warehouse)}"),
        ["_holding"],
        "sum(ordered) AS factory_ordered",
        "sum(in_transit) AS factory_in_transit",
    )
    warehouse_stock = keyed.filter(contains_any("warehouse", policy.stock_markers))
    is_channel = f"platform_site = '{SHARED}' AND warehouse = {literal(policy.channel_warehouse)}"
    with_owner = derive(
        attach(warehouse_stock, factory_totals, ["_holding"]),
        owner=f"if({is_channel}, {literal(policy.channel_owner)}, platform_site)",
        is_hub=contains_any("warehouse", policy.hub_markers),
    )
    return with_owner.selectExpr(
        "warehouse",
        f"""CASE WHEN {contains_any("warehouse", policy.overseas_markers)} THEN 'overseas'
                 WHEN {contains_any("warehouse", policy.wholesale_markers)} THEN 'wholesale'
                 ELSE 'local' END AS kind""",
        f"{owner_shop_site('owner')} AS shop_site",
        f"{owner_site('owner')} AS site",
        "sku",
        "msku",
        "ordered",
        "in_transit + if(is_hub, coalesce(factory_in_transit, 0), 0) AS in_transit",
        "if(is_hub, coalesce(factory_ordered, 0), 0) AS produced",
        "available - reserved_unprocessed AS net_available",
        "reserved_unprocessed + reserved_processed AS reserved_total",
    )


def with_freight_mode(df: DataFrame, settings: LogisticsSettings) -> DataFrame:
    """Add the freight ``mode`` for each row's ``method``, or null if the method is unmapped."""
    return settings.look_up(df, "modes", "method", "mode")


def aggregate_reservations_by_mode(
    transfer_lines: DataFrame, settings: LogisticsSettings
) -> DataFrame:
    """Sum reserved units per shop and MSKU by freight mode, along with those picked for FBA."""
    reserved = transfer_lines.filter(
        f"{IS_RESERVATION} AND {all_not_null(['to_warehouse', 'msku'])}"
    )
    is_picked_for_fba = f"pick_status = '{PICKED}' AND {is_fba('to_warehouse')}"
    return aggregate_by(
        with_freight_mode(reserved, settings),
        [f"{warehouse_shop_site('to_warehouse')} AS shop_site", "msku"],
        *(
            f"{total('qty', f'mode = {literal(code)}')} AS reserved_{mode}"
            for mode, code in MODE_CODES.items()
        ),
        f"{total('qty', is_picked_for_fba)} AS reserved_picked",
    )


def local_stock_pools(own_stock: DataFrame) -> DataFrame:
    """Sum each SKU's local stock by site pool, along with its in-transit units."""
    return aggregate_by(
        own_stock.filter("kind = 'local' AND sku IS NOT NULL"),
        ["sku"],
        *(
            f"{total('net_available', f'site = {literal(site)}')} AS {pool}"
            for site, pool in POOLS.items()
        ),
        *totals("in_transit"),
    )


def overseas_position(
    own_stock: DataFrame, transfer_lines: DataFrame, settings: LogisticsSettings
) -> DataFrame:
    """Return on-hand ``stock`` and picked inbound units per mapped overseas warehouse and SKU."""
    on_hand = own_stock.filter("kind = 'overseas'")
    picked = transfer_lines.filter(
        f"{IS_RESERVATION} AND pick_status = '{PICKED}' AND NOT {is_fba('to_warehouse')}"
    )
    combined = union_by_name(
        on_hand.selectExpr("warehouse", "sku", "net_available AS stock"),
        picked.selectExpr("to_warehouse AS warehouse", "sku", "qty AS reserved"),
    ).filter("sku IS NOT NULL")
    warehouse_totals = aggregate_by(
        combined, ["warehouse", "sku"], *totals("stock", "reserved")
    )
    with_site = settings.look_up(
        warehouse_totals, "warehouse_sites", "warehouse", "site"
    )
    return with_site.filter("site IS NOT NULL").selectExpr(
        "site", *warehouse_totals.columns
    )


def overseas_warehouses(overseas: DataFrame) -> list[str]:
    """Collect the sorted warehouse names, a list bounded by the manually maintained settings."""
    return sorted(
        name for (name,) in overseas.selectExpr("warehouse").distinct().collect()
    )


def pivot_overseas_by_warehouse(
    overseas: DataFrame, warehouses: Sequence[str]
) -> DataFrame:
    """Pivot the overseas position to one row per site and SKU for reporting.

    The output has the totals, followed by ``NAME`` and ``NAME_reserved`` for each given warehouse.
    """
    pivot_exprs = [
        f"{total(measure, f'warehouse = {literal(name)}')} AS {identifier(name + suffix)}"
        for name in warehouses
        for measure, suffix in (("stock", ""), ("reserved", "_reserved"))
    ]
    return aggregate_by(
        overseas,
        ["site", "sku"],
        f"{total('stock')} AS overseas_stock",
        f"{total('reserved')} AS overseas_reserved",
        *pivot_exprs,
    )


def build_inventory_position(
    fba_snapshot: DataFrame, own_stock: DataFrame, reservations: DataFrame
) -> DataFrame:
    """Enrich each FBA stock row with its local stock, purchases and reservations.

    Null measures default to 0. Own stock with no matching FBA row is excluded.
    """
    joined = _with_shared_and_reserved(fba_snapshot, own_stock, reservations)
    return _select_position_columns(
        attach(joined, _aggregate_assigned_stock(own_stock), OFFER_KEY)
    )


def offer_position(
    fba_snapshot: DataFrame, own_stock: DataFrame, reservations: DataFrame
) -> DataFrame:
    """Return the first :func:`build_inventory_position` row per offer, which is all planning needs.

    Deduplication removes offer key skew, so the join to own stock reuses its shuffle. The result
    stays partitioned by offer for the downstream joins to items and inbound units.
    """
    deduplicated = deduplicate_offer_stock(
        _with_shared_and_reserved(fba_snapshot, own_stock, reservations)
    )
    return _select_position_columns(
        deduplicated.join(_aggregate_assigned_stock(own_stock), list(OFFER_KEY), "left")
    )


def _aggregate_assigned_stock(own_stock: DataFrame) -> DataFrame:
    return aggregate_by(
        own_stock.filter("kind = 'local'"),
        OFFER_KEY,
        f"{total('net_available', f'NOT contains(shop_site, {literal(SHARED)})')} AS locked",
        f"{total('in_transit')} AS local_in_transit",
        *totals("ordered", "produced", "reserved_total"),
    )


def _with_shared_and_reserved(
    fba_snapshot: DataFrame, own_stock: DataFrame, reservations: DataFrame
) -> DataFrame:
    unassigned = own_stock.filter(f"kind = 'local' AND shop_site = '{SHARED}'")
    shared_stock = aggregate_by(
        unassigned, ["sku"], f"{total('net_available')} AS shared"
    )
    return attach(
        attach(fba_snapshot, shared_stock, ["sku"]), reservations, SHOP_OFFER_KEY
    )


def _select_position_columns(joined: DataFrame) -> DataFrame:
    return joined.selectExpr(
        "source_row",
        "site",
        *OFFER_KEY,
        *fill_nulls_with_zero(
            "reserved_total", *RESERVED_BY_MODE, "reserved_picked", "sent", "receiving"
        ),
        "coalesce(reserved_picked, 0) + coalesce(sent, 0) + coalesce(receiving, 0) AS fba_inbound",
        *fill_nulls_with_zero(
            "centre_transfer", "centre_processing", "sellable", "fba_available"
        ),
        *fill_nulls_with_zero(
            "long_term", "locked", "shared", "ordered", "local_in_transit", "produced"
        ),
        *fill_nulls_with_zero(*SALES_AVERAGES),
    )
