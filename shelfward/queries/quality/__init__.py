"""Data quality checks that report input problems to be fixed at the source."""

from pyspark.sql import DataFrame, SparkSession

from shelfward.operators import checks, follow_up, parameters, supply
from shelfward.operators.sku_links import find_sku_groups, build_sku_links
from shelfward.queries import open_planner


def catalog_duplicates(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return catalog rows that describe the same offer."""
    return checks.catalog_duplicates(
        open_planner(spark, folder, **options).inputs["offer_catalog"]
    )


def tracking_duplicates(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return tracking rows with a duplicate shipment ID, flagging the one used for the ETA."""
    return checks.tracking_duplicates(
        open_planner(spark, folder, **options).inputs["tracking_log"]
    )


def unmapped_freight_methods(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return transfer freight methods that are not mapped to a transport mode."""
    planner = open_planner(spark, folder, **options)
    return checks.unmapped_freight_methods(
        planner.inputs["transfer_lines"], planner.settings
    )


def warehouse_map_drift(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return overseas warehouses found in either the stock export or the settings, but not both."""
    planner = open_planner(spark, folder, **options)
    return checks.warehouse_map_drift(planner.own_stock, planner.settings)


def unequal_order_lists(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return freight orders whose fulfilment centre and shipment lists differ in length."""
    planner = open_planner(spark, folder, **options)
    return checks.unequal_order_lists(planner.inputs["shipment_headers"])


def missing_regions(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return active US shipments whose fulfilment centre has no region."""
    return checks.missing_regions(open_planner(spark, folder, **options).shipments)


def missing_lead_times(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return shipments and reservations whose lane is missing a required standard lead time."""
    planner = open_planner(spark, folder, **options)
    return checks.missing_lead_times(
        planner.shipment_etas, planner.reservations, planner.inspection_rules
    )


def missing_override_dates(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return inspection entries that mark a shipment as inbound but have no valid date."""
    planner = open_planner(spark, folder, **options)
    return checks.missing_override_dates(planner.inputs["inspections"])


def conflicting_skus(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return each SKU of the offers that are planned or being received under multiple SKUs."""
    planner = open_planner(spark, folder, **options)
    items = planner.items
    receiving = planner.receiving_summary
    conflicts = checks.plan_key_conflicts(
        checks.find_ambiguous_offers(items), receiving
    )
    return checks.conflicting_skus(conflicts, items, receiving)


def plan_key_conflicts(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Aggregate :func:`conflicting_skus` to one row per offer, with a list of its SKUs."""
    return checks.with_sku_lists(conflicting_skus(spark, folder, **options))


def unplannable_items(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return settings rows excluded from the plan, with the reason for each."""
    planner = open_planner(spark, folder, **options)
    excluded_items = parameters.unplannable_items(
        planner.inputs["offer_shares"], planner.forecast_months, planner.policy
    )
    return excluded_items.selectExpr(
        "source_row",
        "source_file",
        "scenario",
        "shop",
        "site",
        "listing",
        "sku",
        "msku",
        "tier",
        "reason",
    )


def unplanned_supply(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return offers with stock or inbound units that a scenario omits, and the row to correct."""
    planner = open_planner(spark, folder, **options)
    offers = supply.build_item_supply(planner.on_hand, planner.inbound_totals)
    return follow_up.unplanned_supply(
        offers, planner.inputs["offer_shares"], planner.items
    )


def share_sum_audit(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return listings whose offer sales shares do not sum to 100%."""
    return checks.audit_share_sums(open_planner(spark, folder, **options).items)


def sku_link_groups(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return groups of SKUs linked to the same offers by settings, stock reports or shipments."""
    planner = open_planner(spark, folder, **options)
    settings = parameters.with_shop_site(planner.inputs["offer_shares"])
    return find_sku_groups(build_sku_links(settings, planner.fba_stock, planner.lines))
