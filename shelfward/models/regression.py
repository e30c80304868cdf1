"""Correct a baseline estimate by fitting a ridge regression to its residuals."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from shelfward.operators.relational import derive


def with_correction(
    training_df: DataFrame, scoring_df: DataFrame, prior_rows: float
) -> DataFrame:
    """Regress ``error`` on ``features`` in one pass and predict ``correction`` for ``scoring_df``.

    The regularization is roughly equivalent to ``prior_rows`` examples with zero error. With little
    training data the baseline dominates, and with none the correction is zero.
    """
    num_examples = training_df.count()
    if not num_examples:
        return derive(scoring_df, correction="0D")
    ridge = LinearRegression(
        labelCol="error",
        predictionCol="correction",
        solver="normal",
        regParam=prior_rows / num_examples,
        standardization=False,
    )
    return ridge.fit(training_df).transform(scoring_df)
