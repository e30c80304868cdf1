"""Forecast each offer's daily sales for the next week from consecutive stock snapshots."""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from shelfward.functions.sql import literal
from shelfward.models.regression import with_correction
from shelfward.operators.inventory import deduplicate_offer_stock
from shelfward.session import checkpointed
from shelfward.vocabulary import OFFER_KEY

SNAPSHOT_INTERVAL_DAYS = 7

# Longer averages correct for noise in the 7-day average, and out-of-stock offers cannot sell.
_FEATURES = {
    "level": "log1p(avg_7d)",
    "gap_15d": "if(avg_15d >= 0, log1p(avg_15d) - log1p(avg_7d), 0)",
    "gap_30d": "if(avg_30d >= 0, log1p(avg_30d) - log1p(avg_7d), 0)",
    "sold_out": "if(fba_available <= 0, 1D, 0D)",
}


def predict_sales_rates(fba_stock: DataFrame, target_date: date) -> DataFrame:
    """Return each offer's ``predicted_rate`` for the week ending on ``target_date``.

    Predictions use only earlier snapshots. ``last_rate`` is the previous week's rate, and
    ``actual_rate`` is the observed rate if the target snapshot is available.
    """
    cutoff = literal(target_date - timedelta(days=SNAPSHOT_INTERVAL_DAYS))
    snapshots = deduplicate_offer_stock(
        fba_stock.filter(f"snapshot_date <= {literal(target_date)}"), "snapshot_date"
    )
    next_week_window = f"""PARTITION BY {", ".join(OFFER_KEY)} ORDER BY snapshot_date RANGE
        BETWEEN {SNAPSHOT_INTERVAL_DAYS} FOLLOWING AND {SNAPSHOT_INTERVAL_DAYS} FOLLOWING"""
    weekly_rates = snapshots.filter("avg_7d >= 0").selectExpr(
        *OFFER_KEY,
        "snapshot_date",
        "avg_7d AS last_rate",
        f"max(avg_7d) OVER ({next_week_window}) AS actual_rate",
        *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
    )
    weekly_rates = checkpointed(weekly_rates.filter(f"snapshot_date <= {cutoff}"))
    features_df = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(weekly_rates.selectExpr("*", "log1p(actual_rate) - level AS error"))
    training_df = features_df.filter(
        f"date_add(snapshot_date, {SNAPSHOT_INTERVAL_DAYS}) <= {cutoff}"
    )
    scoring_df = features_df.filter(f"snapshot_date = {cutoff}")
    return with_correction(
        training_df.filter("error IS NOT NULL"), scoring_df, prior_rows=0.1
    ).selectExpr(
        *OFFER_KEY,
        "last_rate",
        "actual_rate",
        "greatest(0D, expm1(level + correction)) AS predicted_rate",
    )
