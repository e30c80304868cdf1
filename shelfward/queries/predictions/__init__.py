"""Model predictions, with actual values where available."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfward.models.inspection_risk import score_inspection_risk
from shelfward.models.sales_rate import predict_sales_rates
from shelfward.models.tier_suggestion import suggest_tiers
from shelfward.models.transit_time import predict_transit_times
from shelfward.queries import open_planner


def transit_time_model(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Predict door-to-door transit days for shipments with intake since the start of last month."""
    planner = open_planner(spark, folder, **options)
    cutoff = _start_of_last_month(planner.as_of)
    return predict_transit_times(planner.journeys, planner.lanes, cutoff, planner.as_of)


def sales_rate_model(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Predict each offer's daily sales for the week up to the run date, as of one week earlier."""
    planner = open_planner(spark, folder, **options)
    return predict_sales_rates(planner.fba_stock, planner.as_of)


def inspection_risk_model(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Score customs inspection risk for shipments picked up since the start of last month."""
    planner = open_planner(spark, folder, **options)
    cutoff = _start_of_last_month(planner.as_of)
    return score_inspection_risk(planner.shipments, planner.inspection_rules, cutoff)


def tier_suggestion_model(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Suggest a size tier for offers without a known tier and for a holdout set of labeled ones."""
    planner = open_planner(spark, folder, **options)
    return suggest_tiers(
        planner.inputs["offer_shares"], planner.fba_stock, planner.policy
    )


def _start_of_last_month(as_of: date) -> date:
    return (as_of.replace(day=1) - timedelta(days=1)).replace(day=1)
