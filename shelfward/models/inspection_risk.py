"""Predict a shipment's customs inspection probability from historical shipment routes."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from shelfward.functions.sql import literal
from shelfward.operators.relational import attach, aggregate_by
from shelfward.session import checkpointed
from shelfward.vocabulary import SHIPMENT_KEY

ROUTE_COLUMNS = ("country", "region", "carrier", "method")

# L2 regularization strength. Inspections are rare, so route coefficients are shrunk toward zero.
_PRIOR_PRECISION = 3.0


def score_inspection_risk(
    shipments: DataFrame, rules: DataFrame, cutoff: date
) -> DataFrame:
    """Predict ``risk`` for shipments picked up on or after ``cutoff``, training on earlier ones.

    The model is fitted to counts aggregated by route, so its iterations never rescan the shipments.
    """
    valid_shipments = shipments.filter("shipment_id != '' AND pickup_date IS NOT NULL")
    labelled = checkpointed(
        attach(valid_shipments, rules, ["shipment_id"]).selectExpr(
            *SHIPMENT_KEY,
            *(f"coalesce({column}, '') AS {column}" for column in ROUTE_COLUMNS),
            "held IS NOT NULL AS inspected",
            f"pickup_date < {literal(cutoff)} AS is_history",
        )
    )
    training_df = aggregate_by(
        labelled.filter("is_history"),
        [*ROUTE_COLUMNS, "int(inspected) AS label"],
        "count(*) AS weight",
    )
    scoring_df = labelled.filter("NOT is_history")
    num_shipments, num_inspected = training_df.selectExpr(
        "sum(weight)", "sum(weight * label)"
    ).first()
    if not num_inspected or num_inspected == num_shipments:
        base_rate = ((num_inspected or 0) + 1) / ((num_shipments or 0) + 2)
        return scoring_df.selectExpr(
            *SHIPMENT_KEY, "inspected", f"{base_rate}D AS risk"
        )

    hasher = FeatureHasher(
        inputCols=list(ROUTE_COLUMNS), outputCol="features", numFeatures=2**14
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_PRECISION / num_shipments,
        standardization=False,
        tol=1e-4,
    ).fit(hasher.transform(training_df))
    predictions = model.transform(hasher.transform(scoring_df))
    return predictions.select(
        *SHIPMENT_KEY, "inspected", vector_to_array("probability")[1].alias("risk")
    )
