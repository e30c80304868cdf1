"""Tests comparing whitening with a full eigendecomposition."""

from unittest.mock import Mock

import numpy as np
import pytest

from shelfward.llm import whitening
from shelfward.llm.subspace_iteration import largest_eigenpairs
from shelfward.llm.whitening import fit_whitening, with_whitened
from tests.builders import values
from tests.llm.corpus import with_clashing_columns

SPECTRA = {
    "falling": 1 / np.arange(1, 201),
    "nearly flat": np.linspace(1.1, 0.9, 200),
    "steep": 0.01 ** np.arange(200),
    "one far above": np.append(1e8, np.linspace(2, 1, 199)),
    "a cluster wider than the block": np.append(
        1 + 1e-7 * np.arange(60, 0, -1), np.full(140, 0.5)
    ),
    "flat but for a constant dimension": np.append(np.linspace(1.2, 1, 199), 0),
    "rank two": np.append([3, 2], np.zeros(198)),
    "all equal": np.ones(200),
    "zero": np.zeros(200),
}


def embeddings(spark, vectors):
    df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )
    return with_clashing_columns(df.coalesce(3))


def make_matrix_with_spectrum(spectrum):
    basis = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(spectrum),) * 2)
    ).Q
    return basis * spectrum @ basis.T


@pytest.mark.parametrize("name", SPECTRA)
def test_largest_eigenpairs_are_within_tolerance(name):
    spectrum = SPECTRA[name]
    matrix = make_matrix_with_spectrum(spectrum)
    eigvals, eigvecs, _ = largest_eigenpairs(
        matrix.dot, len(matrix), 4, spare=20, tolerance=1e-13
    )
    assert eigvals == pytest.approx(spectrum[:4], rel=0, abs=1e-12 * spectrum[0])
    assert (
        np.linalg.norm(matrix @ eigvecs - eigvecs * eigvals, axis=0).max()
        <= 2e-13 * spectrum[0]
    )
    assert eigvecs.T @ eigvecs == pytest.approx(np.eye(4), abs=1e-13)


def test_filtered_iteration_converges_faster_than_plain_subspace_iteration():
    spectrum = SPECTRA["nearly flat"]
    matmul_spy = Mock(wraps=make_matrix_with_spectrum(spectrum).dot)
    largest_eigenpairs(matmul_spy, 200, 4, spare=20, tolerance=1e-13)
    assert 10 * matmul_spy.call_count < np.log(1e-13) / np.log(
        spectrum[24] / spectrum[3]
    )


def test_fit_matches_full_eigendecomposition_with_large_mean(spark, monkeypatch):
    monkeypatch.setattr(whitening, "_VALUES_PER_TASK", 5_000)
    samples = np.random.default_rng(0).standard_normal(
        (400, 40)
    ) @ make_matrix_with_spectrum(0.8 ** np.arange(40))
    df = embeddings(spark, (1e6 + samples).tolist())
    model = fit_whitening(df, components=3, spare=12)

    variances, axes = np.linalg.eigh(np.cov(samples.T, bias=True))
    assert model.explained == pytest.approx(
        variances[:-4:-1] / variances.sum(), rel=1e-8
    )
    assert np.abs(model.components.T @ axes[:, :-4:-1]) == pytest.approx(
        np.eye(3), abs=1e-8
    )
    whitened = np.array([row.whitened for row in with_whitened(df, model).collect()])
    assert whitened.T @ whitened / 400 == pytest.approx(np.eye(3), abs=1e-10)
    assert (
        model.identity_error < 1e-10
        and (model.residuals <= 1e-13 * variances[-1]).all()
    )


def test_invalid_vectors_are_excluded_from_fit_and_whitened_to_null(spark):
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    df = embeddings(
        spark, [*invalid_vectors, [1.0, 5.0], [1.0, 5.0], [3.0, 5.0], [3.0, 5.0]]
    )
    df = df.selectExpr("*", "'old' AS whitened")
    model = fit_whitening(df, components=4)
    assert (model.count, model.variances.tolist()) == (4, [pytest.approx(1)])
    whitened_df = with_whitened(df, model)
    assert whitened_df.columns == df.columns
    assert [vector for _, vector in values(whitened_df, "vec_id", "whitened")] == [
        None
    ] * 6 + [[pytest.approx(sign)] for sign in (-1, -1, 1, 1)]


@pytest.mark.parametrize(
    "vectors, whitened", [([], []), ([None], [None]), ([[0.1, 7.0]] * 3, [[]] * 3)]
)
def test_zero_variance_input_has_no_components(spark, vectors, whitened):
    df = embeddings(spark, vectors)
    model = fit_whitening(df, components=2)
    assert [row.whitened for row in with_whitened(df, model).collect()] == whitened
