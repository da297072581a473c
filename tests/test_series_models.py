"""Summaries and orders of the series' forecast models, against NumPy."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from salescast.operators import outlook

START, SEASON, HORIZON = dt.date(2010, 1, 1), 52, 12


def _changes(seed: int, n: int, coefficients: list[float]) -> np.ndarray:
    rng, out = np.random.default_rng(seed), np.zeros(n)
    for t in range(n):
        out[t] = rng.normal() + sum(a * out[t - k] for k, a in enumerate(coefficients, 1) if t >= k)
    return out


#: Yearly changes of made-up series: none at all, one value, noise, and orders 1 to 3.
CHANGES = {1: np.zeros(30), 2: np.array([3.0]), 3: _changes(1, 900, []), 4: _changes(2, 900, [0.7]), 5: _changes(3, 900, [0.2, 0.6]),
           6: _changes(4, 900, [0.1, 0.2, -0.6]), 7: np.full(20, 2.0)}


@pytest.fixture(scope="module")
def current(spark):
    rows = []
    for dept, w in CHANGES.items():
        y = [1000.0] * SEASON
        for change in w:
            y.append(y[-SEASON] + change)
        y += [5.0] * HORIZON
        rows += [(1, dept, START + dt.timedelta(weeks=i), float(v)) for i, v in enumerate(y)]
    rows += [(1, 99, START + dt.timedelta(weeks=i), 1.0) for i in range(SEASON + HORIZON)]  # too short
    return spark.createDataFrame(rows, "store long, dept long, date date, weekly_sales double")


def _near(value: float | None, wanted: float | None) -> bool:
    return value is None if wanted is None else value == pytest.approx(wanted, rel=1e-7, abs=2e-6)


def test_summaries_equal_numpy(current):
    found = {r.dept: r for r in outlook.seasonal_ar_summary(current).collect()}
    assert set(found) == set(CHANGES)
    for dept, w in CHANGES.items():
        r, n, before = found[dept], len(w), np.append(0, w[:-1])
        phi = (w @ before) / (w @ w) if w @ w > 0 else 0.0
        e = w - phi * before
        c = e - e.mean()
        error, variance = math.sqrt((1 - phi**2) / n), float(np.mean(e**2))
        likelihood = -n / 2 * (math.log(2 * math.pi * variance) + 1) if variance else None
        ljung = n * (n + 2) * (c[1:] @ c[:-1] / (c @ c)) ** 2 / (n - 1) if n > 1 and c @ c > 0 else None
        m2, m3, m4 = (float(np.mean(c**k)) for k in (2, 3, 4))
        jarque = n / 6 * ((m3 / m2**1.5) ** 2 + (m4 / m2**2 - 3) ** 2 / 4) if m2 > 0 else None
        wanted = {
            "n_obs": n, "phi": phi, "std_error": error, "p_value": math.erfc(abs(phi / error) / math.sqrt(2)), "variance": variance,
            "log_likelihood": likelihood, "aic": None if likelihood is None else 4 - 2 * likelihood,
            "bic": None if likelihood is None else 2 * math.log(n) - 2 * likelihood, "ljung_box": ljung,
            "ljung_box_p": None if ljung is None else math.erfc(math.sqrt(ljung / 2)), "jarque_bera": jarque,
            "jarque_bera_p": None if jarque is None else math.exp(-jarque / 2)}
        assert all(_near(r[k], v) for k, v in wanted.items()), (dept, r, wanted)


def test_orders_are_recovered_and_equal_numpy(current):
    found = {r.dept: r for r in outlook.seasonal_ar_order(current).collect()}
    assert [found[d].ar_order for d in (1, 3, 4, 5, 6)] == [0, 0, 1, 2, 3]
    assert found[1].variance == 0 and found[1].aic is None
    for dept, w in CHANGES.items():
        g = [float(w[k:] @ w[:len(w) - k]) / len(w) if k < len(w) else 0.0 for k in range(4)]
        every = []
        for p in range(4 if g[0] else 0):
            a = np.linalg.solve([[g[abs(i - j)] for j in range(p)] for i in range(p)], g[1:p + 1]) if p else np.zeros(0)
            v = g[0] - a @ g[1:p + 1]
            every.append((len(w) * math.log(v) + 2 * p, p, v, a))
        if every:
            aic, p, v, a = min(every, key=lambda x: x[:2])
            r = found[dept]
            assert r.ar_order == p and _near(r.variance, v) and _near(r.aic, aic)
            assert all(_near(r[f"ar{j + 1}"], a[j] if j < p else None) for j in range(3))
