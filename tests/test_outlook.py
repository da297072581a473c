"""What moves sales, against least squares in NumPy; box plots of empty columns;
types and missing values of CSV deliveries."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from salescast.operators import outlook
from salescast.operators.profile import approx_box_stats, box_stats, counts_of, describe_numeric, iqr_outliers
from salescast.sources import read_sales_csv

MODEL_DDL = "store long, dept long, date date, weekly_sales double, " + ", ".join(
    f"{c} {'int' if c == 'is_holiday' else 'double'}" for c in outlook.DRIVERS)


def _model_rows(n_series: int):
    rng = np.random.default_rng(3)
    rows, x, y = [], [], []
    for dept in range(n_series):
        first, second = (np.r_[rng.integers(0, 2), rng.normal(size=4)] for _ in range(2))
        change = 0.1 + (second - first) @ [0.5, -0.2, 0.3, 0.0, 1.0] + rng.normal(scale=0.1)
        level = 100.0 * (dept + 1)
        for day, values, amount in ((dt.date(2016, 1, 1), first, level),
                                    (dt.date(2016, 12, 30), second, level * np.exp(change))):
            rows.append((1, dept, day, float(amount), int(values[0]), *map(float, values[1:])))
        x.append([1, *(second - first)])
        y.append(change)
    return rows, np.array(x), np.array(y)


def test_change_drivers_equal_least_squares(spark):
    rows, x, y = _model_rows(60)
    found = {r.term: r for r in outlook.change_drivers(spark.createDataFrame(rows, MODEL_DDL)).collect()}
    beta, ssr, *_ = np.linalg.lstsq(x, y, rcond=None)
    errors = np.sqrt(ssr[0] / (60 - 6) * np.diag(np.linalg.inv(x.T @ x)))
    for term, b, e in zip(["intercept", *outlook.DRIVERS], beta, errors):
        assert (found[term].coefficient, found[term].std_error) == pytest.approx((b, e), rel=1e-8)
        assert found[term].t_value == pytest.approx(b / e, rel=1e-8) and found[term].n_pairs == 60


@pytest.mark.parametrize("n_series", [0, 6])
def test_too_few_pairs_give_no_coefficients(spark, n_series):
    out = outlook.change_drivers(spark.createDataFrame(_model_rows(n_series)[0], MODEL_DDL)).collect()
    assert len(out) == 6 and all(r.coefficient is None and r.n_pairs == n_series for r in out)


@pytest.mark.parametrize("stats", [box_stats, approx_box_stats])
def test_column_without_values_keeps_its_row(spark, stats):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, b double")
    out = {r.column_name: r for r in stats(df, ["a", "b"]).collect()}
    assert out["a"].n == 2 and out["b"].n == 0 and out["b"].median is None


@pytest.mark.parametrize("report", [describe_numeric, box_stats, iqr_outliers])
def test_known_counts_are_not_counted_again(spark, monkeypatch, report):
    df = spark.createDataFrame([(1, 1, dt.date(2016, 1, 1), v, None) for v in (1.0, 2.0, 2.5, 3.0, 90.0)],
                               "store long, dept long, date date, a double, b double")
    wanted, counts = sorted(report(df, ["a"]).collect()), counts_of(df, ["a", "b", "dept"])
    monkeypatch.setattr("salescast.operators.profile.value_counts", None)
    assert sorted(report(df, ["a"], counts=counts).collect()) == wanted


def test_best_forecast_finds_current_sales_once(spark, tmp_path):
    first = dt.date(2015, 1, 2)
    rows = [(1, 1, first + dt.timedelta(weeks=i), 100.0 + i % 52) for i in range(110)]
    ddl = "store long, dept long, date date, weekly_sales double"
    spark.createDataFrame(rows, ddl).write.parquet(str(tmp_path / "sales"))
    weeks = spark.createDataFrame([(1, 1, first + dt.timedelta(weeks=110))], "store long, dept long, date date")
    found = outlook.best_forecast(weeks, spark.read.parquet(str(tmp_path / "sales")))
    assert found.first().forecast == pytest.approx(106.0)
    assert not [f for f in found.inputFiles() if str(tmp_path) in f]


def test_backtests_copy_no_rows(spark):
    rows = [(1, 1, dt.date(2015, 1, 2) + dt.timedelta(weeks=i), 100.0 + i % 52) for i in range(110)]
    sales = spark.createDataFrame(rows, "store long, dept long, date date, weekly_sales double")
    found = outlook.best_forecast(sales.select("store", "dept", "date"), sales)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Expand" not in plan


def test_best_forecast_of_odd_requests(spark):
    ddl, first = "store long, dept long, date date", dt.date(2015, 1, 2)
    days = [first + dt.timedelta(weeks=i) for i in range(170)]
    amounts = [(1, dept, day, 100.0 + i % 52) for dept in (1, None) for i, day in enumerate(days[:110])]
    sales = spark.createDataFrame([*amounts, (1, 2, days[0], 5.0)], f"{ddl}, weekly_sales double")
    # A week of the history, one asked for twice, 52 weeks ahead and more; series without a number or with little history.
    asked = [(1, 1, day) for day in [days[5], days[110], *days[110:163]]] + [(1, None, days[110]), (1, 2, days[110]), (2, 3, days[110])]
    found = outlook.best_forecast(spark.createDataFrame(asked, ddl), sales).collect()
    assert sorted(map(str, ((r.store, r.dept, r.date) for r in found))) == sorted(map(str, asked))
    own = sorted((r for r in found if r.dept == 1), key=lambda r: (r.date, r.backtest_rmse is None, r.forecast))
    assert [r.method for r in own] == ["seasonal_naive"] * 52 + ["same_week"] * 2 + ["own_mean"]
    assert [r.forecast for r in own[:52]] == [100.0 + (58 + i) % 52 for i in range(52)]
    assert {r.dept: (r.method, r.backtest_rmse) for r in found if r.dept != 1} == {
        None: ("none", None), 2: ("own_mean", None), 3: ("none", None)}


def test_sales_csv_types(spark, tmp_path):
    text = "Store,Dept,Date,Weekly_Sales,IsHoliday\n1,2,2016-02-05,0.1,TRUE\n1,3,2016-02-05,NA,NA\n"
    (tmp_path / "a.csv").write_text(text)
    day = dt.date(2016, 2, 5)
    assert sorted(map(tuple, read_sales_csv(spark, str(tmp_path)).collect()), key=str) == [
        (1, 2, day, 0.1, True), (1, 3, day, None, None)]
