"""The Dickey-Fuller test: a worked example and its rate of false alarms."""

from __future__ import annotations

import numpy as np
import pytest

from salescast.operators import unitroot


def test_adf_example_and_untestable_series():
    res = unitroot.adf_test(np.array([3, 1, 4, 1, 5, 9, 2, 6, 5, 3.0]), max_lag=0)
    assert res["adf_stat"] == pytest.approx(-3.071609, abs=1e-6)
    with pytest.raises(ValueError):
        unitroot.adf_test(np.full(20, 5.0))
    with pytest.raises(ValueError):
        unitroot.adf_test(np.array([1.0, 2.0, 3.0]))


def test_adf_rejection_rate_on_random_walks():
    rng = np.random.default_rng(7)
    stats = [unitroot.adf_test(np.cumsum(rng.normal(size=100)), max_lag=0)
             for _ in range(400)]
    rate = np.mean([s["adf_stat"] < s["crit_5pct"] for s in stats])
    assert 0.02 < rate < 0.09
    stationary = unitroot.adf_test(rng.normal(size=200))
    assert stationary["p_value"] < 0.05
