"""Plan reports for management, purchasing and logistics teams."""

from pyspark.sql import DataFrame, SparkSession

from shelfward.operators import follow_up, insights
from shelfward.operators.inbound import build_shipment_inbound
from shelfward.queries import open_planner


def freight_rollup(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Roll up items to replenish and units by freight mode: per planner, per site and overall."""
    return insights.freight_rollup(open_planner(spark, folder, **options).pooled)


def top_lost_sales(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the top 20 items by projected lost sales per scenario and site."""
    return insights.top_lost_sales(open_planner(spark, folder, **options).risks)


def purchase_gap(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Find SKUs that need additional purchases to meet freight requirements across all shops."""
    planner = open_planner(spark, folder, **options)
    return insights.compute_purchase_gap(planner.assessed, planner.own_stock)


def arrival_delay_impact(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Simulate added stockouts and lost sales per site if all freight is 7, 14 or 30 days late."""
    planner = open_planner(spark, folder, **options)
    return insights.simulate_arrival_delays(planner.outlook, planner.as_of)


def expedite_candidates(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Find shipments worth expediting, with the lost sales avoided if they arrived today."""
    planner = open_planner(spark, folder, **options)
    inbound = build_shipment_inbound(
        planner.carried_lines, planner.as_of, planner.policy
    )
    return insights.find_expedite_candidates(planner.outlook, inbound, planner.as_of)


def excess_stock(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Find items that have no stockouts and still have stock at the end of their horizon."""
    return insights.find_excess_stock(open_planner(spark, folder, **options).outlook)


def stockouts_after_shipping(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return lost sales remaining after planned freight ships, and the unavoidable portion."""
    planner = open_planner(spark, folder, **options)
    return follow_up.stockouts_after_shipping(planner.pooled, planner.as_of)
