"""Matrix-free solver for the largest eigenpairs of a covariance matrix, using block products.

Implements Chebyshev-filtered subspace iteration (Zhou, Saad, Tiago and Chelikowsky, 2006): a matrix
polynomial damps the spectrum below the block's Ritz values, QR restores an orthonormal basis, and
Rayleigh-Ritz rotates it towards the eigenvectors. Each product is one pass over the data. The
arrays in memory have one row per dimension and a few columns, regardless of the number of vectors.
"""

from collections.abc import Callable
from math import acosh, ceil
from typing import NamedTuple

import numpy as np

MatrixProduct = Callable[[np.ndarray], np.ndarray]

_MAX_DEGREE = 10
# Amplifying the dominant direction any further would lose the others to rounding error.
_MAX_GAIN = 1e10
# Minimum relative gap between the damped interval and the smallest requested eigenvalue.
_MARGIN = 0.02


class Eigenpairs(NamedTuple):
    """Descending ``values``, unit column ``vectors`` and their ``images`` under the matrix."""

    values: np.ndarray
    vectors: np.ndarray
    images: np.ndarray

    @property
    def residuals(self) -> np.ndarray:
        """Residual norms: each pair is exact for a matrix within this distance of the true one."""
        return np.linalg.norm(self.images - self.vectors * self.values, axis=0)


def largest_eigenpairs(
    matmul: MatrixProduct, dimensions: int, num_pairs: int, spare: int, tolerance: float
) -> Eigenpairs:
    """Return the top eigenpairs, with residuals at most ``tolerance`` times the largest eigenvalue.

    The block starts with ``num_pairs + spare`` columns. It is widened whenever convergence stalls,
    which happens when a cluster of eigenvalues is larger than the block.
    """
    rng = np.random.default_rng(0)
    block = rng.standard_normal((dimensions, min(dimensions, num_pairs + spare)))
    spectrum_floor, previous_error = np.inf, np.inf
    while True:
        basis = np.linalg.qr(block).Q
        pairs = _rayleigh_ritz(basis, matmul(basis))
        error = pairs.residuals[:num_pairs].max()
        threshold = tolerance * pairs.values[0]
        if error <= threshold:
            return Eigenpairs(*(field[..., :num_pairs] for field in pairs))

        block_size = basis.shape[1]
        if block_size == dimensions:
            raise ArithmeticError(
                f"Rounding leaves residuals above the tolerance of {tolerance}"
            )
        if error > previous_error / 2:
            new_columns = rng.standard_normal(
                (dimensions, min(block_size, dimensions - block_size))
            )
            block = np.hstack((pairs.vectors, new_columns))
            previous_error = np.inf
        else:
            lower = spectrum_floor if spectrum_floor < pairs.values[-1] else 0.0
            block, floor_estimate = _apply_chebyshev_filter(
                matmul, pairs, num_pairs, lower, error / threshold
            )
            spectrum_floor = min(spectrum_floor, floor_estimate)
            previous_error = error


def _rayleigh_ritz(basis: np.ndarray, images: np.ndarray) -> Eigenpairs:
    projected = basis.T @ images
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return Eigenpairs(
        values[::-1], basis @ rotation[:, ::-1], images @ rotation[:, ::-1]
    )


def _apply_chebyshev_filter(
    matmul: MatrixProduct, pairs: Eigenpairs, num_pairs: int, lower: float, gain: float
) -> tuple[np.ndarray, float]:
    """Damp the spectrum from ``lower`` to the block's Ritz values and estimate its true minimum."""
    largest = pairs.values[0]
    smallest_wanted = pairs.values[:num_pairs][-1]
    upper = min(pairs.values[-1], smallest_wanted - _MARGIN * (smallest_wanted - lower))
    centre = (upper + lower) / 2
    radius = max((upper - lower) / 2, largest / _MAX_GAIN)

    def estimate_degree(factor: float, eigenvalue: float) -> float:
        return acosh(factor) / acosh(max((eigenvalue - centre) / radius, 1 + _MARGIN))

    stable_degree = int(estimate_degree(_MAX_GAIN, largest))
    required_degree = ceil(estimate_degree(4 * gain, smallest_wanted))
    degree = min(_MAX_DEGREE, stable_degree, required_degree)
    blocks, images = [pairs.vectors], [pairs.images]
    block = (pairs.images - centre * pairs.vectors) / radius
    for _ in range(1, degree):
        blocks.append(block)
        images.append(matmul(block))
        block = 2 * (images[-1] - centre * block) / radius - blocks[-2]
    return block, _estimate_spectrum_floor(np.hstack(blocks), np.hstack(images))


def _estimate_spectrum_floor(blocks: np.ndarray, images: np.ndarray) -> float:
    """Return the blocks' smallest Ritz value minus its residual. Only affects convergence speed."""
    norms = np.maximum(np.linalg.norm(blocks, axis=0), 1.0)
    basis, singular_values, vt = np.linalg.svd(blocks / norms, full_matrices=False)
    is_significant = singular_values > 1e-8 * singular_values[0]
    images = images / norms @ vt[is_significant].T / singular_values[is_significant]
    pairs = _rayleigh_ritz(basis[:, is_significant], images)
    return max(0.0, pairs.values[-1] - pairs.residuals[-1])
