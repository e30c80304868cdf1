"""Vectorised quantile function (inverse CDF) of the beta distribution."""

import math
from statistics import NormalDist

import numpy as np

_BISECTION_STEPS = 30
# When both parameters exceed this, the Cornish-Fisher expansion is about as accurate as bisection.
_NORMAL_APPROX_THRESHOLD = 1e5


def beta_quantile(a: np.ndarray, b: np.ndarray, probability: float) -> np.ndarray:
    """Compute the quantile of each Beta(a, b) at the given probability, to eight decimal places."""
    use_approx = np.minimum(a, b) > _NORMAL_APPROX_THRESHOLD
    quantiles = np.empty(len(a))
    quantiles[use_approx] = _cornish_fisher_quantile(
        a[use_approx], b[use_approx], probability
    )
    quantiles[~use_approx] = _bisection_quantile(
        a[~use_approx], b[~use_approx], probability
    )
    return quantiles


def _cornish_fisher_quantile(
    a: np.ndarray, b: np.ndarray, probability: float
) -> np.ndarray:
    """Estimate the quantile by normal approximation with a Cornish-Fisher skewness correction."""
    total = a + b
    z = NormalDist().inv_cdf(probability)
    stddev = np.sqrt(a * b / (total + 1)) / total
    return a / total + z * stddev + (z * z - 1) * (b - a) / (3 * total * (total + 2))


def _bisection_quantile(a: np.ndarray, b: np.ndarray, probability: float) -> np.ndarray:
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    log_scale = log_gamma(a + b) - log_gamma(a) - log_gamma(b)
    quantiles = np.zeros(len(a))
    for step in range(1, _BISECTION_STEPS + 1):
        x = quantiles + 0.5**step
        # The continued fraction converges quickly left of the mode, so use symmetry on the right.
        is_left = x < (a + 1) / (a + b + 2)
        prefactor = np.exp(log_scale + a * np.log(x) + b * np.log1p(-x))
        tail = prefactor * _continued_fraction(
            *np.where(is_left, (a, b, x), (b, a, 1 - x))
        )
        quantiles = np.where(
            np.where(is_left, tail, 1 - tail) <= probability, x, quantiles
        )
    return quantiles


def _continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate the continued fraction of the incomplete beta function using Lentz's method.

    See Abramowitz and Stegun, 26.5.8.
    """
    c = np.ones(len(x))
    d = 1 / (1 - (a + b) * x / (a + 1))
    value, m = d / a, 0
    while not m or np.any(np.abs(c * d - 1) > 1e-10):
        m += 1
        even_term = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        for term in (even_term, odd_term):
            c = _replace_zeros(1 + term / c)
            d = 1 / _replace_zeros(1 + term * d)
            value = value * c * d
    return value


def _replace_zeros(values: np.ndarray) -> np.ndarray:
    return np.where(values == 0, 1e-30, values)
