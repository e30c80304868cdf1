"""PCA whitening: centre embeddings and scale their principal components to unit variance.

The covariance matrix is never materialized. In each pass, every task computes ``X.T @ (X @ Q)`` for
its centred vectors ``X`` and a narrow block ``Q``, and Spark sums the partial products. Tasks, the
shuffle and the driver therefore hold only block-sized matrices, and the vectors are never shuffled.
:mod:`shelfward.llm.subspace_iteration` chooses the blocks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, desc, expr

from shelfward.llm.runtime import ship_package
from shelfward.llm.subspace_iteration import largest_eigenpairs
from shelfward.operators.relational import aggregate_by
from shelfward.sources.folders import staging

IS_VALID_EMBEDDING = (
    "size(embedding) > 0 AND forall(embedding, c -> (abs(double(c)) < 1e70) IS TRUE)"
)

_VALUES_PER_TASK = 1_000_000


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """Principal components of ``count`` vectors, with one column of ``components`` per variance."""

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    # Error bounds: each variance is within its residual of a true covariance eigenvalue.
    residuals: np.ndarray
    # Measured maximum absolute difference between the whitened covariance and the identity.
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def fit_whitening(
    embeddings: DataFrame, components: int, spare: int = 20, tolerance: float = 1e-13
) -> WhiteningModel:
    """Compute the top ``components`` eigenvectors of the covariance of the ``embedding`` column.

    Uses the population covariance and does not deduplicate rows. Vectors are skipped if they are
    null or empty, contain a null, a NaN or a magnitude of 1e70 or more, or do not have the most
    common length (ties go to the longest).

    The subspace iteration oversamples by ``spare`` columns and stops when every residual is within
    ``tolerance`` relative to the largest variance. Components with variance at or below that
    threshold are dropped, so small inputs yield fewer components, and zero or one vector yields
    none. Signs are chosen so that each component's largest-magnitude entry is positive. Repeated
    eigenvalues get an arbitrary orthonormal basis of their eigenspace.
    """
    if components < 1 or spare < 1 or tolerance <= 0:
        raise ValueError(
            "The components, the spare columns and the tolerance must be positive"
        )
    ship_package(embeddings.sparkSession)
    valid = embeddings.filter(IS_VALID_EMBEDDING).selectExpr(
        "CAST(embedding AS array<double>) AS embedding"
    )
    dimension_counts = aggregate_by(
        valid, ["size(embedding) AS dimensions"], "count(*) AS count"
    )
    dimensions, count = dimension_counts.orderBy(
        desc("count"), desc("dimensions")
    ).first() or (0, 0)
    if not count:
        return WhiteningModel(
            0, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0, np.empty(0), 0.0
        )

    with staging(embeddings.sparkSession) as stage:
        staged = stage(valid.filter(f"size(embedding) = {dimensions}"))
        num_partitions = 1 + count * dimensions // _VALUES_PER_TASK

        def average(term: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
            return _sum_over_batches(staged, term, num_partitions) / count

        mean = average(lambda x: x.sum(axis=0))
        (total_variance,) = average(lambda x: np.square(x - mean).sum())

        def multiply_by_covariance(block: np.ndarray) -> np.ndarray:
            def compute_partial_product(x: np.ndarray) -> np.ndarray:
                centred = x - mean
                return centred.T @ (centred @ block)

            return average(compute_partial_product).reshape(block.shape)

        eigenpairs = largest_eigenpairs(
            multiply_by_covariance, dimensions, components, spare, tolerance
        )
        # Rounding error in the mean gives even identical vectors a small nonzero variance.
        has_variance = eigenpairs.values > max(
            tolerance * eigenpairs.values[0], tolerance**2 * (mean @ mean)
        )
        axes, variances = (
            eigenpairs.vectors[:, has_variance],
            eigenpairs.values[has_variance],
        )
        axes = axes * np.sign(
            axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))]
        )

        def compute_whitened_gram(x: np.ndarray) -> np.ndarray:
            whitened = (x - mean) @ axes / np.sqrt(variances)
            return whitened.T @ whitened

        error = np.abs(
            average(compute_whitened_gram) - np.eye(len(variances)).ravel()
        ).max(initial=0)
    residuals = eigenpairs.residuals[has_variance]
    return WhiteningModel(
        count, mean, axes, variances, float(total_variance), residuals, float(error)
    )


def with_whitened(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add or replace ``whitened``: the centred ``embedding`` projected onto the scaled components.

    All rows are retained. The value is null for vectors that :func:`fit_whitening` would skip.
    """
    ship_package(embeddings.sparkSession)
    mean = model.mean
    projection = model.components / np.sqrt(model.variances)

    def whiten(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            is_null = batch.is_null()
            whitened = (_to_matrix(batch.drop_null(), len(mean)) - mean) @ projection
            end_offsets = (
                np.cumsum(~is_null.to_numpy(zero_copy_only=False)) * projection.shape[1]
            )
            offsets = np.append(0, end_offsets).astype(np.int32)
            yield pa.ListArray.from_arrays(offsets, whitened.ravel(), mask=is_null)

    is_valid = f"size(embedding) = {len(mean)} AND {IS_VALID_EMBEDDING}"
    valid_embedding = expr(f"if({is_valid}, CAST(embedding AS array<double>), NULL)")
    return embeddings.withColumn(
        "whitened", arrow_udf(whiten, "array<double>")(valid_embedding)
    )


def _to_matrix(list_array: pa.Array, dimensions: int = -1) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), dimensions)


def _sum_over_batches(
    df: DataFrame, term: Callable[[np.ndarray], np.ndarray], num_partitions: int
) -> np.ndarray:
    """Return the flattened element-wise sum of ``term`` over all vector batches, in one pass."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = (
            np.ravel(term(_to_matrix(batch["embedding"])))
            for batch in batches
            if len(batch)
        )
        if (first := next(terms, None)) is not None:
            yield pa.record_batch(
                {"cell": np.arange(len(first)), "value": sum(terms, first)}
            )

    partial_sums = df.coalesce(num_partitions).mapInArrow(
        sum_partition, "cell long, value double"
    )
    totals = (
        aggregate_by(partial_sums, ["cell"], "sum(value)")
        .coalesce(num_partitions)
        .collect()
    )
    return np.array([value for _, value in sorted(totals)])
