"""Sales and shipment history queries: forecast comparison, lane performance and reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from shelfward.functions.sql import literal
from shelfward.operators import checks, freight_history, sales
from shelfward.operators.freight import with_freight_needs
from shelfward.operators.projection import with_stockout_risk, with_stockouts
from shelfward.operators.supply import with_supply
from shelfward.queries import open_planner
from shelfward.vocabulary import ITEM_KEY, MODES


def recent_sales_shares(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Compute listing rates, style shares and SKU shares from the last 15 and 30 days of sales."""
    planner = open_planner(spark, folder, **options)
    items = planner.items.filter(f"scenario = {literal(planner.policy.base_scenario)}")
    return sales.compute_recent_sales_shares(
        sales.with_recent_sales(items, planner.fba_snapshot)
    )


def recent_sales_freight(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Project stockouts and freight requirements at each offer's 15-day and 30-day run rates.

    No forecast is required, so offers without one are included.
    """
    planner = open_planner(spark, folder, **options)
    offers = planner.item_settings.filter(
        f"scenario = {literal(planner.policy.base_scenario)}"
    )
    offer_sales = sales.with_recent_sales(offers, planner.fba_snapshot)
    outlook = sales.build_run_rate_scenarios(
        with_supply(offer_sales, planner.on_hand, planner.inbound_totals)
    )
    freight_needs = with_freight_needs(
        with_stockout_risk(with_stockouts(outlook), planner.as_of)
    )
    return freight_needs.selectExpr(
        *ITEM_KEY, "item_rate", "first_stockout_day", "lost_units", *MODES
    )


def forecast_vs_recent_sales(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Compare each listing's current-month forecast with its last 30 days of sales."""
    planner = open_planner(spark, folder, **options)
    items = sales.with_recent_sales(planner.item_settings, planner.fba_snapshot)
    return sales.compare_forecast_to_recent_sales(
        items, planner.calendar, planner.as_of
    )


def lane_performance(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Compare each lane's standard leg times with the actual times of tracked shipments."""
    planner = open_planner(spark, folder, **options)
    return freight_history.lane_performance(
        planner.journeys, planner.lanes, planner.as_of
    )


def lead_time_proposals(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Propose values for missing standard lead times based on tracking history."""
    planner = open_planner(spark, folder, **options)
    missing = checks.missing_lead_times(
        planner.shipment_etas, planner.reservations, planner.inspection_rules
    )
    return freight_history.propose_lead_times(missing, planner.journeys, planner.as_of)


def inbound_reconciliation(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Find offers where the marketplace's expected units differ from the seller's shipped units."""
    planner = open_planner(spark, folder, **options)
    return freight_history.reconcile_inbound(
        planner.fba_snapshot, planner.undated_lines
    )


def approx_transit_percentiles(
    spark: SparkSession, folder: str, **options
) -> DataFrame:
    """Estimate door-to-door transit time percentiles per carrier and channel."""
    planner = open_planner(spark, folder, **options)
    return freight_history.estimate_transit_percentiles(
        planner.milestones, planner.as_of
    )


def approx_distinct_shipped(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Estimate distinct SKU and shipment counts per destination country, monthly and overall."""
    planner = open_planner(spark, folder, **options)
    return freight_history.estimate_distinct_shipped(planner.lines, planner.shipments)


def heavy_hitter_skus(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Find SKUs that appear on at least 2% of a warehouse's shipment lines."""
    lines = open_planner(spark, folder, **options).inputs["shipment_lines"]
    return freight_history.find_heavy_hitter_skus(lines).withColumnRenamed(
        "sku_lines", "estimated_lines"
    )
