"""Exposure by ingredient, combined filters and top indications on a small made-up store."""

import numpy as np
import pytest
from builders import demo, drug

from adrsignal.functions.special import gamma_cdf


def test_gamma_distribution_of_large_shapes():
    shape = np.array([9_999.0, 10_001.0, 1e7, 1e8])
    # Near its mean, P(s, s) is 1/2 + 1 / (3 sqrt(2 pi s)).
    assert np.allclose(gamma_cdf(shape, shape, 1.0), 0.5 + 1 / (3 * np.sqrt(2 * np.pi * shape)), atol=1e-7)
    below, above = (gamma_cdf(np.array([s + 150.0]), np.array([s]), 1.0)[0] for s in (9_999.999, 10_000.0))
    assert abs(below - above) < 1e-6
