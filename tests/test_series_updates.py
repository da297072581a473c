"""Regression forecasts against NumPy, and series models that follow the feed."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest

from salescast.operators import outlook
from salescast.operators.current import current_series_rows
from salescast.operators.series_models import models_from_parts, update_models, yearly_parts
from salescast.sources import RetailTables
from salescast.sources.ingest import split_by_arrival
from tests.conftest import assert_rows_equal, compare_with_sql, sf_dir, spark_frame

START, SEASON, HORIZON = dt.date(2010, 1, 1), 52, 12
COLUMNS = outlook.REGRESSORS


def _made_up_series(dept: int, n: int, holdout_amount: float) -> list[tuple]:
    """Amounts that follow all regressors; in dept 2 one repeats another and one is constant."""
    rng = np.random.default_rng(dept)
    x = rng.normal(size=(n, len(COLUMNS))) * [1, 20, 1, 5, 1, 1, 9]
    if dept == 2:
        x[:, 2], x[:, 4] = 3 * x[:, 1] + 2, 7.0
    y = 5000 + x @ np.arange(1, 8) + rng.normal(size=n)
    y[-HORIZON:] = holdout_amount
    return [(1, dept, START + dt.timedelta(weeks=i), float(y[i]), *map(float, x[i])) for i in range(n)]


def _forecasts(spark, holdout_amount: float):
    rows = [r for dept, n in ((1, 200), (2, 150), (3, 72), (4, 71)) for r in _made_up_series(dept, n, holdout_amount)]
    rows.append((1, 1, START - dt.timedelta(weeks=1), 1.0, None, *[1.0] * 6))  # lacks a regressor
    schema = "store long, dept long, date date, weekly_sales double, " + ", ".join(f"{c} double" for c in COLUMNS)
    found = outlook.seasonal_regression_forecast(spark.createDataFrame(rows, schema)).collect()
    return rows, {(r.dept, r.step): r for r in found}


def test_regression_forecasts_equal_numpy(spark):
    rows, found = _forecasts(spark, 10.0)
    assert set(found) == {(d, h) for d in (1, 2, 3) for h in range(1, HORIZON + 1)}  # 71 rows are too few
    for dept in (1, 2, 3):
        own = np.array([r[3:] for r in rows if r[1] == dept and r[4] is not None])
        change, m = own[SEASON:] - own[:-SEASON], len(own) - HORIZON
        used = [1, 2, 4, 6, 7] if dept == 2 else list(range(1, 8))
        trained = change[:m - SEASON]
        slopes = np.linalg.lstsq(trained[:, used], trained[:, 0], rcond=None)[0]
        spread = 1.959964 * np.sqrt(np.mean((trained[:, 0] - trained[:, used] @ slopes) ** 2))
        for h in range(1, HORIZON + 1):
            wanted, r = own[m + h - 1 - SEASON, 0] + change[m - SEASON + h - 1, used] @ slopes, found[dept, h]
            assert (r.forecast, r.lower, r.upper) == pytest.approx((wanted, wanted - spread, wanted + spread), rel=1e-8, abs=1e-5)
            assert r.date == START + dt.timedelta(weeks=m + h - 1)


def test_held_out_amounts_do_not_change_the_forecast(spark):
    (_, a), (_, b) = _forecasts(spark, 10.0), _forecasts(spark, 1e6)
    assert a == b


def test_updated_models_equal_models_built_at_once(spark):
    sales = RetailTables.load(spark, sf_dir("sf0.001")).weekly_sales
    wanted = spark_frame(models_from_parts(yearly_parts(current_series_rows(sales))))
    folder = tempfile.mkdtemp(prefix="series-models-")
    before, after = split_by_arrival(sales, dt.datetime(2016, 5, 1, tzinfo=dt.timezone.utc))
    update_models(spark, folder, before, "1", store_buckets=2)
    for update in ("2", "3"):  # the second time nothing is new
        assert_rows_equal(spark_frame(update_models(spark, folder, after, update)), wanted, rel=0, abs_tol=0)


def test_updates_read_their_records_no_more_than_needed(spark):
    schema = RetailTables.load(spark, sf_dir("sf0.001")).weekly_sales.schema
    folder, arrived, read = tempfile.mkdtemp(prefix="series-models-"), dt.datetime(2017, 1, 10), spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    def reads(day: dt.date, update: str) -> int:
        before, rows = read.value, [(1, 1, day, 5.0, False, arrived), (1, 1, None, 5.0, False, arrived)]
        models = update_models(spark, folder, spark.createDataFrame(spark.sparkContext.parallelize(rows, 1).map(counted), schema), update)
        assert models.first().last_date == day  # a record without a date counts for no week
        return (read.value - before) / len(rows)

    assert reads(dt.date(2016, 12, 23), "1") == 1
    assert reads(dt.date(2016, 12, 30), "2") == 2  # once for the weeks to merge with, once to merge
    assert reads(dt.date(2016, 12, 30), "2") == 0  # the merged weeks are there


def test_withdrawn_amounts_leave_the_model(spark):
    schema = RetailTables.load(spark, sf_dir("sf0.001")).weekly_sales.schema
    folder, arrived = tempfile.mkdtemp(prefix="series-models-"), dt.datetime(2017, 1, 10)

    def records(amounts: dict, day: int):
        return spark.createDataFrame([(1, 1, d, y, False, arrived + dt.timedelta(days=day)) for d, y in amounts.items()], schema)

    assert update_models(spark, folder, records({}, 0), "0").count() == 0
    old, new = dt.date(2015, 12, 25), dt.date(2016, 12, 23)
    week = dt.timedelta(days=7)
    first = update_models(spark, folder, records({old: 10.0, old + week: 20.0, new: 13.0, new + week: 26.0}, 0), "1").first()
    assert (first.n_weeks, first.last_date, first.last_change, first.n_links, first.phi) == (4, new + week, 6.0, 1, 18 / 45)
    # The only amount of 2016's first week and the last one go; the change of a year later goes with it.
    second = update_models(spark, folder, records({old + week: None, new + week: -1.0}, 1), "2").first()
    assert (second.n_weeks, second.last_date, second.last_change, second.n_links, second.phi) == (2, new, 3.0, 0, 0.0)
    assert update_models(spark, folder, records({old: 0.0, new: None}, 2), "3").count() == 0


def test_best_forecast_equals_sql_on_more_series(spark):
    from salescast.plans import outlook as jobs
    d = sf_dir("sf0.01")
    compare_with_sql(jobs.publish_best_forecast(spark, d), jobs.PUBLISH_BEST_FORECAST_SQL, d, rel=1e-7, abs_tol=1e-6)
