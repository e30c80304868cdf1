"""Predict door-to-door freight transit times from delivered shipments."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame

from shelfward.functions.sql import literal
from shelfward.models.regression import with_correction
from shelfward.operators.freight_history import transit_days_expr
from shelfward.operators.relational import attach
from shelfward.session import checkpointed
from shelfward.vocabulary import LANE_KEY, LEGS, SHIPMENT_KEY

# For lanes with standard transit times, the model learns a multiplicative correction by carrier and
# channel. For lanes without them, it has to predict the full duration from channel and country.
_FEATURES = {
    "has_standard": "standard_days IS NOT NULL",
    "by_carrier": "carrier",
    "by_channel": "concat_ws('|', standard_days IS NULL, channel)",
    "by_route": "concat_ws('|', standard_days IS NULL, channel, country)",
}


def predict_transit_times(
    shipments: DataFrame, lanes: DataFrame, cutoff: date, as_of: date
) -> DataFrame:
    """Return ``predicted_days`` for intakes on or after ``cutoff``, training on earlier deliveries."""
    standard_times = lanes.selectExpr(*LANE_KEY, f"{' + '.join(LEGS)} AS standard")
    enriched = checkpointed(
        attach(
            shipments.filter("intake_date IS NOT NULL"), standard_times, LANE_KEY
        ).selectExpr(
            *SHIPMENT_KEY,
            *LANE_KEY,
            "standard",
            "intake_date",
            f"{transit_days_expr(as_of)} AS actual_days",
        )
    )
    delivered = enriched.filter(
        f"date_add(intake_date, actual_days) < {literal(cutoff)}"
    )
    scoring_df = enriched.filter(f"intake_date >= {literal(cutoff)}")
    # Few lanes lack a standard time, so augment the training data with null-standard copies.
    training_df = _build_features(
        delivered, "explode(array_distinct(array(standard, NULL)))"
    )
    return with_correction(
        training_df, _build_features(scoring_df, "standard"), prior_rows=20
    ).selectExpr(
        *SHIPMENT_KEY,
        "intake_date",
        "actual_days",
        "greatest(0D, expm1(log_standard + correction)) AS predicted_days",
    )


def _build_features(shipments: DataFrame, standard_days_expr: str) -> DataFrame:
    features_df = shipments.selectExpr(
        "*", f"{standard_days_expr} AS standard_days"
    ).selectExpr(
        "*",
        "log1p(coalesce(standard_days, 0)) AS log_standard",
        "log1p(actual_days) - log_standard AS error",
        *(f"{expr} AS {name}" for name, expr in _FEATURES.items()),
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=1024
    )
    return hasher.transform(features_df)
