"""Vectorized quantile function for the beta distribution."""

import math

import numpy as np

BISECTION_STEPS = 36
TOLERANCE = 1e-10
TINY = 1e-300

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def beta_quantiles(
    probability: float, alpha: np.ndarray, beta: np.ndarray
) -> np.ndarray:
    """Compute each distribution's quantile at ``probability`` by bisection, to about ten decimal places.

    A shape parameter of 0 is treated as the limiting case, with all mass at one endpoint.
    """
    alpha = np.maximum(alpha, TOLERANCE)
    beta = np.maximum(beta, TOLERANCE)
    log_norm = _log_gamma(alpha + beta) - _log_gamma(alpha) - _log_gamma(beta)
    low = np.zeros(len(alpha))
    for step in 0.5 ** np.arange(1, BISECTION_STEPS + 1):
        low += step * (_beta_cdf(low + step, alpha, beta, log_norm) <= probability)
    return low


def _beta_cdf(
    x: np.ndarray, alpha: np.ndarray, beta: np.ndarray, log_norm: np.ndarray
) -> np.ndarray:
    """Evaluate the regularized incomplete beta function, using symmetry so the continued fraction converges quickly."""
    reflected = x > (alpha + 1) / (alpha + beta + 2)
    a = np.where(reflected, beta, alpha)
    b = np.where(reflected, alpha, beta)
    prefactor = np.exp(log_norm + alpha * np.log(x) + beta * np.log1p(-x))
    tail = prefactor / (a * _continued_fraction(np.where(reflected, 1 - x, x), a, b))
    return np.where(reflected, 1 - tail, tail)


def _continued_fraction(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Evaluate ``1 + d1 / (1 + d2 / ...)`` (DLMF 8.17.22) by Lentz's method, skipping elements once they converge."""
    value, active = np.ones(len(x)), np.arange(len(x))
    c, d, m = np.ones(len(x)), np.zeros(len(x)), 0
    while len(active):
        odd_term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        m += 1
        even_term = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        delta = np.zeros(len(x))
        for term in (odd_term, even_term):
            c, d = _replace_zeros(1 + term / c), 1 / _replace_zeros(1 + term * d)
            value[active] *= c * d
            delta += np.abs(c * d - 1)
        active, x, a, b, c, d = (
            arr[delta > TOLERANCE] for arr in (active, x, a, b, c, d)
        )
    return value


def _replace_zeros(values: np.ndarray) -> np.ndarray:
    return np.where(values == 0, TINY, values)
