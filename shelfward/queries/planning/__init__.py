"""Queries for projected stockouts, lost sales and replenishment quantities."""

from pyspark.sql import DataFrame, SparkSession

from shelfward.operators import cover, projection
from shelfward.plans.stages import plan_from_inputs, run_all
from shelfward.queries import open_planner, create_trial_run
from shelfward.vocabulary import ITEM_KEY, MODES, OFFER_KEY, SHOP_OFFER_KEY


def item_supply(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return each offer's opening stock, locked local stock and inbound units by status."""
    return open_planner(spark, folder, **options).supply.selectExpr(
        *OFFER_KEY,
        "opening",
        "credited_variance",
        "coalesce(locked, 0) AS locked",
        "arriving",
        "shipped",
        "reserved",
        "pickup",
    )


def days_of_cover(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return each item's days of cover: on hand, including inbound, and including local stock."""
    return open_planner(spark, folder, **options).covered.selectExpr(
        *ITEM_KEY, *cover.COVER_COLUMNS
    )


def projected_inventory(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Project each item's daily marketplace stock and lost demand."""
    return projection.build_daily_projection(
        open_planner(spark, folder, **options).outlook
    )


def stockout_episodes(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return one row per item and period of consecutive out-of-stock days."""
    planner = open_planner(spark, folder, **options)
    return projection.explode_stockout_episodes(planner.projected, planner.as_of)


def stockout_summary(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return each item's first stockout, total stockout days and lost sales."""
    return open_planner(spark, folder, **options).risks.selectExpr(
        *ITEM_KEY, *projection.RISK_COLUMNS
    )


def freight_split(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Return the units each item requires by express, air and sea."""
    return open_planner(spark, folder, **options).assessed.selectExpr(*ITEM_KEY, *MODES)


def replenishment_plan(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Compute the full plan for every scenario directly from the inputs, without publishing."""
    return open_planner(spark, folder, **options).plan


def replenishment_plan_job(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Run the pipeline through the plan stage and return the published plan."""
    return plan_from_inputs(create_trial_run(spark, folder, **options)).read("plan")


def full_planning_run(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Run every stage and return the main report table."""
    return run_all(create_trial_run(spark, folder, **options)).read("main")
