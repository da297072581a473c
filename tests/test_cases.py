"""Small hand-made cases with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salescast.functions import calendar_year, iso_week
from salescast.operators import profile, reports, series
from salescast.operators.current import current_sales, latest_within, quarantined_sales
from salescast.operators.merge import merge_sales
from salescast.operators.quantiles import exact_quantiles

SALES_DDL = ("store bigint, dept bigint, date date, weekly_sales double, "
             "is_holiday boolean, received_at timestamp")


def ts(day: str, hour: int = 0) -> dt.datetime:
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)


def d(day: str) -> dt.date:
    return dt.date.fromisoformat(day)


def test_latest_record_wins_in_any_order(spark):
    rows = [
        (1, 1, d("2016-01-01"), 10.0, False, ts("2016-01-04")),
        (1, 1, d("2016-01-01"), 12.0, False, ts("2016-02-04")),   # restated later
        (1, 1, d("2016-01-01"), 12.0, False, ts("2016-02-04")),   # exact repeat
        (1, 2, d("2016-01-01"), None, False, ts("2016-01-04")),
        (1, 2, d("2016-01-01"), 5.0, False, ts("2016-01-04")),    # same instant, greater
        (1, 3, d("2016-01-01"), 7.0, None, ts("2016-01-04")),
    ]
    for order in (rows, list(reversed(rows))):
        df = spark.createDataFrame(order, SALES_DDL).repartition(3)
        got = {(r.dept): r.weekly_sales for r in current_sales(df).collect()}
        assert got == {1: 12.0, 2: 5.0, 3: 7.0}


def test_latest_records_take_one_sort_and_no_hash_table(spark):
    feed = spark.createDataFrame([(1, 1, d("2016-01-01"), 10.0, False, ts("2016-01-04"))], SALES_DDL)
    for current, in_order in ((current_sales(feed), ["store", "dept", "date"]),
                              (latest_within(feed.repartition("store", "date"), ["store", "date", "dept"]), ["store", "date"])):
        plan = current.sortWithinPartitions(*in_order)._jdf.queryExecution().executedPlan().toString()
        assert "HashAggregate" not in plan
        assert plan.count("Sort [") == 1


def test_quarantine_first_rule(spark):
    stores = spark.createDataFrame([(1, "A", 100)], "store bigint, type string, size bigint")
    rows = [
        (9, 1, d("2016-01-02"), 1.0, None, ts("2016-01-04")),   # unknown store first
        (1, 1, d("2016-01-02"), 1.0, None, ts("2016-01-04")),   # not a Friday
        (1, 1, d("2016-01-01"), 1.0, None, ts("2016-01-04")),   # missing flag
        (1, 1, d("2016-01-01"), 1.0, True, ts("2016-01-05")),   # valid
    ]
    q = quarantined_sales(spark.createDataFrame(rows, SALES_DDL), stores)
    assert sorted(r.reason for r in q.collect()) == ["missing_flag", "not_friday", "unknown_store"]


def test_join_misses_keep_rows(spark):
    current = spark.createDataFrame([
        (1, 1, d("2016-01-01"), 10.0, True, ts("2016-01-04")),    # flag differs
        (2, 1, d("2016-01-01"), 10.0, False, ts("2016-01-04")),   # unknown store-week
        (3, 1, d("2016-01-01"), 10.0, False, ts("2016-01-04")),   # unknown store
    ], SALES_DDL)
    features = spark.createDataFrame(
        [(1, d("2016-01-01"), 50.0, 2.5, None, None, None, None, None, 210.0, 7.5, False),
         (1, d("2016-01-01"), 50.0, 2.5, None, None, None, None, None, 210.0, 7.5, False)],
        "store bigint, date date, temperature double, fuel_price double, markdown1 double, "
        "markdown2 double, markdown3 double, markdown4 double, markdown5 double, cpi double, "
        "unemployment double, is_holiday boolean")
    stores = spark.createDataFrame([(1, "A", 100), (2, "B", 50)],
                                   "store bigint, type string, size bigint")
    merged = merge_sales(current, features, stores).collect()
    assert len(merged) == 3
    assert all(r.temperature is None for r in merged)
    assert {r.store: r.type for r in merged} == {1: "A", 2: "B", 3: None}
    years = reports.store_yearly_sales(current, stores).collect()
    assert {r.store: r.type for r in years} == {1: "A", 2: "B", 3: None}


def test_nonpositive_amounts_and_sums(spark):
    rows = [(1, k, d("2016-01-01"), v, False, ts("2016-01-04"))
            for k, v in enumerate([-5.0, 0.0, None, 10.0])]
    cur = current_sales(spark.createDataFrame(rows, SALES_DDL))
    total = reports.yearly_sales(cur).collect()[0]
    assert total.sales_millions == pytest.approx(5.0 / 1e6)
    assert series.positive_rows(cur).count() == 1


def test_exact_quartiles_and_std(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 4, 10]], "weekly_sales double")
    long_df = profile.long_values(df, ["weekly_sales"])
    q = {r.prob: r.quantile for r in exact_quantiles(long_df, [0.25, 0.5, 0.75]).collect()}
    assert q == {0.25: 1.75, 0.5: 3.0, 0.75: 5.5}
    desc = profile.describe_numeric(df, ["weekly_sales"]).collect()[0]
    assert desc.std == pytest.approx(4.031129, abs=1e-6)


def test_exact_quantiles_large_skewed_column(spark):
    # Many repeats of a hot value plus a long tail: the band selection must
    # still give the exact order statistics.
    n = 120_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(7.0)).otherwise(
            (F.col("id") * 7919 % 100_003).cast("double")).alias("value"),
        F.lit("v").alias("column_name"))
    got = {r.prob: r.quantile for r in exact_quantiles(df, [0.1, 0.5, 0.9]).collect()}
    import numpy as np
    values = np.sort(np.array([7.0 if i % 3 == 0 else float(i * 7919 % 100_003)
                               for i in range(n)]))
    for p, v in got.items():
        assert v == pytest.approx(float(np.quantile(values, p)))


def test_box_stats_outlier(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 8, 9, 100]],
                               "weekly_sales double")
    r = profile.box_stats(df, ["weekly_sales"]).collect()[0]
    assert (r.q1, r.median, r.q3) == (3.25, 5.5, 7.75)
    assert (r.lo_fence, r.hi_fence) == (-3.5, 14.5)
    assert (r.lo_whisker, r.hi_whisker, r.n_outliers) == (1.0, 9.0, 1)


def test_pairwise_and_constant_correlation(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 5.0), (2.0, None, 5.0), (4.0, 3.0, 5.0), (None, 9.0, 5.0),
         (7.0, 1.0, 5.0), (9.0, 8.0, 5.0)], "a double, b double, c double")
    got = {(r.col_x, r.col_y): r.corr for r in
           profile.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "b")] == pytest.approx(0.597320, abs=1e-6)
    assert got[("b", "a")] == got[("a", "b")]
    assert got[("a", "c")] is None
    assert len(got) == 9


def test_year_boundary_week(spark):
    df = spark.createDataFrame([(d("2010-01-01"),)], "date date")
    r = df.select(calendar_year("date").alias("y"), iso_week("date").alias("w")).collect()[0]
    assert (r.y, r.w) == (2010, 53)


def test_holdout_split_shuffled(spark):
    start = d("2012-01-06")
    rows = [(1, 1, start + dt.timedelta(weeks=i), 100.0 + i, False, ts("2013-01-01"))
            for i in range(143)]
    rows += [(1, 2, start + dt.timedelta(weeks=i), 5.0, False, ts("2013-01-01"))
             for i in range(10)]
    df = spark.createDataFrame(rows, SALES_DDL).orderBy(F.rand(7))
    out = series.holdout_split(df)
    counts = {(r.dept, r.is_holdout): r["count"] for r in
              out.groupBy("dept", "is_holdout").count().collect()}
    assert counts == {(1, False): 131, (1, True): 12, (2, True): 10}


def test_pure_season_recovered(spark):
    import math
    pattern = [1 + 0.5 * math.sin(2 * math.pi * k / 52) for k in range(52)]
    mean = sum(pattern) / 52
    pattern = [p / mean for p in pattern]
    start = d("2012-01-06")
    rows = [(1, 1, start + dt.timedelta(weeks=i), 100.0 * pattern[i % 52], False,
             ts("2015-01-01")) for i in range(143)]
    out = series.series_seasonal_decompose(spark.createDataFrame(rows, SALES_DDL)).collect()
    with_trend = [r for r in out if r.trend is not None]
    assert len(with_trend) == 91
    for r in with_trend:
        assert r.trend == pytest.approx(100.0, rel=1e-9)
        assert r.residual == pytest.approx(1.0, rel=1e-9)
        assert r.seasonal == pytest.approx(pattern[(r.position - 1) % 52], rel=1e-9)


def test_lag0_adf_example(spark):
    start = d("2012-01-06")
    vals = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3]
    rows = [(1, 1, start + dt.timedelta(weeks=i), float(v), False, ts("2013-01-01"))
            for i, v in enumerate(vals)]
    r = series.adf_lag0(spark.createDataFrame(rows, SALES_DDL)).collect()[0]
    assert r.n_obs == 9
    assert r.adf_stat == pytest.approx(-3.071609, abs=1e-6)


def test_csv_dialect_bare_cr_na_and_booleans(spark, tmp_path):
    from salescast.sources import read_csv
    from salescast.sources.schemas import STORE_FEATURES_SCHEMA
    # Made-up indicator rows in the delivered CSV dialect: bare carriage
    # returns between records, NA for missing values, TRUE/FALSE flags.
    text = ("Store,Date,Temperature,Fuel_Price,MarkDown1,MarkDown2,MarkDown3,MarkDown4,"
            "MarkDown5,CPI,Unemployment,IsHoliday\r"
            "1,2010-02-05,42.31,2.572,NA,NA,NA,NA,NA,211.0963582,8.106,FALSE\r"
            "1,2010-02-12,38.51,2.548,NA,NA,NA,NA,NA,211.2421698,8.106,TRUE\r")
    path = tmp_path / "features.csv"
    path.write_bytes(text.encode())
    df = read_csv(spark, str(path), STORE_FEATURES_SCHEMA)
    rows = df.collect()
    assert len(rows) == 2
    assert rows[0].markdown1 is None and rows[0].cpi == pytest.approx(211.0963582)
    assert [r.is_holiday for r in rows] == [False, True]
    assert rows[1].date == d("2010-02-12")


def test_year_filter_reaches_the_scan(spark, small_dir):
    from salescast.operators.reports import sales_in_year
    from salescast.sources import RetailTables
    df = sales_in_year(RetailTables.load(spark, small_dir).weekly_sales, 2016)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "date" in plan.split("PushedFilters")[1][:200]
    years = {r[0] for r in df.select(F.year("date")).distinct().collect()}
    assert years == {2016}


def test_parse_date_text(spark):
    from salescast.functions import parse_date
    df = spark.createDataFrame([("2012-10-26",), ("bad",)], "t string")
    got = [r[0] for r in df.select(parse_date("t")).collect()]
    assert got == [d("2012-10-26"), None]


def test_bucketed_rank_equals_window_rank_with_ties(spark):
    from pyspark.sql import Window

    from salescast.operators.ranking import rank_desc_within
    # Many stores per year and only 37 distinct totals, so ties cross
    # bucket boundaries everywhere.
    df = spark.range(20_000).select(
        (F.col("id") % 3 + 2015).cast("int").alias("year"),
        F.col("id").alias("store"),
        ((F.col("id") * 7919) % 37).cast("double").alias("total_sales"))
    got = rank_desc_within(df, ["year"], "total_sales", "r", buckets=16)
    want = df.withColumn("w", F.rank().over(
        Window.partitionBy("year").orderBy(F.desc("total_sales"))).cast("int"))
    joined = got.join(want, ["year", "store"])
    assert joined.count() == 20_000
    assert joined.where(F.col("r") != F.col("w")).count() == 0
