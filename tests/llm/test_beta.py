"""Tests for beta quantiles against closed forms, binomial sums and the normal approximation."""

from math import comb
from statistics import NormalDist

import numpy as np
import pytest

from tallyhouse.llm.beta import beta_quantiles


@pytest.mark.parametrize("share", [0.001, 0.05, 0.5, 0.9])
def test_integer_parameters_match_binomial_sums(share):
    alpha, beta = np.random.default_rng(0).integers(1, 80, (2, 60))
    for a, b, x in zip(
        alpha.tolist(), beta.tolist(), beta_quantiles(share, alpha, beta).tolist()
    ):
        trials = a + b - 1
        cdf = sum(
            comb(trials, k) * x**k * (1 - x) ** (trials - k)
            for k in range(a, trials + 1)
        )
        assert cdf == pytest.approx(share, abs=1e-8)


def test_skewed_distributions_match_closed_forms():
    shapes = np.array([0.01, 0.3, 2.5, 1e4])
    ones = np.ones(4)
    assert beta_quantiles(0.05, shapes, ones) == pytest.approx(
        0.05 ** (1 / shapes), abs=1e-9
    )
    assert beta_quantiles(0.05, ones, shapes) == pytest.approx(
        1 - 0.95 ** (1 / shapes), abs=1e-9
    )


def test_handles_large_zero_and_empty_parameters():
    actual = beta_quantiles(0.05, np.array([3e9, 0, 5]), np.array([7e9, 5, 0]))
    assert actual == pytest.approx(
        [NormalDist(0.3, (0.21 / 1e10) ** 0.5).inv_cdf(0.05), 0, 1], abs=1e-8
    )
    assert len(beta_quantiles(0.05, np.zeros(0), np.zeros(0))) == 0
