"""Queries for planning items and their demand forecasts."""

from pyspark.sql import DataFrame, SparkSession

from shelfward.operators import demand
from shelfward.plans.stages import publish_parameters
from shelfward.queries import open_planner, create_trial_run
from shelfward.vocabulary import ITEM_KEY


def share_parameters_job(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Run the parameters stage and return the enriched settings that it published."""
    return (
        publish_parameters(create_trial_run(spark, folder, **options))
        .read("shares")
        .drop("source_file")
    )


def forecast_calendar(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return each listing's current and future months as contiguous periods with daily rates."""
    return open_planner(spark, folder, **options).calendar


def manual_demand_segments(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the consecutive periods in which planners manually override a listing's daily rate."""
    return demand.unpivot_manual_segments(
        open_planner(spark, folder, **options).manual_schedules
    )


def planning_items(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return plannable items with their resolved horizons and freight thresholds."""
    return open_planner(spark, folder, **options).items.selectExpr(
        *ITEM_KEY,
        "source_row",
        "site",
        "owner",
        "listing",
        "style",
        "tier",
        "ship_policy",
        "style_share",
        "sku_share",
        "horizon",
        "express_day",
        "air_day",
        "sea_day",
    )


def daily_demand(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return each item's demand for every day of its demand curve."""
    return demand.daily_demand(open_planner(spark, folder, **options).item_demand)


def horizon_demand(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return each item's total forecast units over its planning horizon."""
    return demand.compute_horizon_demand(
        open_planner(spark, folder, **options).item_demand
    )
