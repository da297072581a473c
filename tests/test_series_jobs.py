"""Per-series Spark jobs: bad series get a status and never fail the
others; the forecasting study runs end to end."""

from __future__ import annotations

import datetime as dt

import numpy as np

from salescast.operators import forecasting as fc
from salescast.plans import runs
from tests.conftest import sf_dir


def _series_frame(spark):
    start = dt.date(2015, 2, 6)
    rng = np.random.default_rng(0)
    rows = []
    walk = 1000 + np.cumsum(rng.normal(scale=20, size=143))
    for i, v in enumerate(walk):
        rows.append((1, 1, start + dt.timedelta(weeks=i), float(v)))
    for i in range(60):
        rows.append((1, 2, start + dt.timedelta(weeks=i), 50.0))        # constant
    for i in range(3):
        rows.append((1, 3, start + dt.timedelta(weeks=i), 10.0 + i))    # too short
    return spark.createDataFrame(rows, "store bigint, dept bigint, date date, weekly_sales double")


def test_adf_statuses(spark):
    out = {r.dept: r for r in fc.adf_by_series(_series_frame(spark)).collect()}
    assert out[1].status == "ok" and out[1].p_value is not None
    assert out[2].status == "constant"
    assert out[3].status == "too_short"
    counts = {r.verdict: r.n_series for r in
              fc.stationarity_summary(fc.adf_by_series(_series_frame(spark))).collect()}
    assert counts.get("untestable") == 2 and sum(counts.values()) == 3


def test_forecast_run_writes_every_table(spark):
    manifest = {r.table_name: r.n_rows for r in
                runs.sales_forecast_run(spark, sf_dir("sf0.001"), tree_sizes=[2, 3]).collect()}
    expected = {"sales_decomposition", "adf_test", "seasonal_ar_forecast", "forecast_method_comparison",
                "regressor_comparison", "stationarity_survey"}
    assert set(manifest) == expected
    assert manifest["regressor_comparison"] == 5
    assert all(n > 0 for n in manifest.values())
