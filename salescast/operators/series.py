"""Per-series window operators over current sales.

A series is one (store, dept). Its model rows are its current rows with a
positive amount, ordered by date and numbered 1..n; gaps are ignored, so
positions are adjacent as in positional time-series models. Every window is
partitioned by (store, dept): a series holds at most one row per week of
the history, so no window partition grows with the number of stores. After
the first window, later windows and per-series aggregates reuse the same
hash partitioning and need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["store", "dept"]
SEASON = 52
HALF_SEASON = SEASON // 2
Z95 = 1.959964


def _series_window(order: str = "date") -> Window:
    return Window.partitionBy(*SERIES).orderBy(order)


def _whole_series() -> Window:
    return Window.partitionBy(*SERIES)


def positive_rows(current: DataFrame) -> DataFrame:
    """Model rows of every series: current rows with weekly_sales > 0."""
    return current.where(F.col("weekly_sales") > 0).select(*SERIES, "date", "weekly_sales")


def with_positions(rows: DataFrame) -> DataFrame:
    """Add ``position`` (1..n by date) and ``n`` (series length)."""
    return (
        rows.withColumn("position", F.row_number().over(_series_window()).cast("int"))
        .withColumn("n", F.count("*").over(_whole_series()).cast("int"))
    )


def holdout_split(current: DataFrame, horizon: int = 12) -> DataFrame:
    """Flag the last ``horizon`` rows of every series as holdout."""
    rows = with_positions(positive_rows(current))
    return rows.select(*SERIES, "date", "weekly_sales",
                       (F.col("position") > F.col("n") - horizon).alias("is_holdout"))


def centered_trend(current: DataFrame, period: int = SEASON) -> DataFrame:
    """Centred 2x``period`` moving average of every series (the trend of a
    yearly decomposition); null for the first and last period/2 rows."""
    return _trend(with_positions(positive_rows(current)), period).select(
        *SERIES, "date", "position", "weekly_sales", "trend")


def _trend(rows: DataFrame, period: int, keys: list[str] | None = None,
           value: str = "weekly_sales") -> DataFrame:
    keys = SERIES if keys is None else keys
    half = period // 2
    w = Window.partitionBy(*keys).orderBy("position") if keys else Window.orderBy("position")
    span = w.rowsBetween(-half, half)
    y = F.col(value)
    inner = F.sum(y).over(span) - (F.lag(y, half).over(w) + F.lead(y, half).over(w)) / 2
    ok = (F.col("position") > half) & (F.col("position") <= F.col("n") - half)
    return rows.withColumn("trend", F.when(ok, inner / period))


def _seasonal(rows: DataFrame, period: int, keys: list[str], value: str) -> DataFrame:
    """Multiplicative seasonal factor per phase, normalised to mean 1, and
    the residual. Uses windows only: per (keys, phase) the phase mean of
    y / trend, then the mean of the ``period`` phase means."""
    phase_w = Window.partitionBy(*keys, "phase") if keys else Window.partitionBy("phase")
    all_w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    ratio = F.col(value) / F.col("trend")
    with_a = (
        rows.withColumn("phase", ((F.col("position") - 1) % period).cast("int"))
        .withColumn("_a", F.avg(ratio).over(phase_w))
        .withColumn("_phase_rows", F.count("*").over(phase_w))
    )
    # Mean over phases of a: every row carries its phase's a, so weight each
    # row by 1 / (rows in its phase) and divide by the number of phases.
    mean_a = F.sum(F.col("_a") / F.col("_phase_rows")).over(all_w) / period
    return (
        with_a.withColumn("seasonal", F.col("_a") / mean_a)
        .withColumn("residual", F.col(value) / (F.col("trend") * F.col("seasonal")))
        .drop("_a", "_phase_rows")
    )


def series_seasonal_decompose(current: DataFrame, period: int = SEASON) -> DataFrame:
    """Multiplicative yearly decomposition of every series with at least
    two periods of rows: observed, trend, seasonal and residual."""
    rows = with_positions(positive_rows(current)).where(F.col("n") >= 2 * period)
    out = _seasonal(_trend(rows, period), period, SERIES, "weekly_sales")
    return out.select(*SERIES, "date", "position", F.col("weekly_sales").alias("observed"),
                      "trend", "seasonal", "residual")


def aggregate_decompose(by_date: DataFrame, period: int = SEASON) -> DataFrame:
    """Multiplicative decomposition of one aggregate series (date, y).

    The input has one row per week, bounded by the calendar rather than the
    data size, so its windows run without partition keys.
    """
    w = Window.orderBy("date")
    rows = (
        by_date.select("date", F.col("mean_sales").alias("observed"))
        .withColumn("position", F.row_number().over(w).cast("int"))
        .withColumn("n", F.count("*").over(Window.partitionBy()).cast("int"))
        .where(F.col("n") >= 2 * period)
    )
    out = _seasonal(_trend(rows, period, keys=[], value="observed"), period, [], "observed")
    return out.select("date", "position", "observed", "trend", "seasonal", "residual")


def series_gaps(current: DataFrame) -> DataFrame:
    """Span, row count, missing Fridays and runs of missing Fridays of every
    series (positive amounts on Fridays only)."""
    rows = current.where((F.col("weekly_sales") > 0) & (F.dayofweek("date") == 6))
    step = F.datediff(F.col("date"), F.lag("date").over(_series_window())) / 7
    flagged = rows.select(*SERIES, "date").withColumn("_step", step)
    return (
        flagged.groupBy(*SERIES)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("n_rows"),
            F.count(F.when(F.col("_step") > 1, 1)).alias("n_gaps"),
        )
        .withColumn(
            "n_missing",
            (F.datediff("last_date", "first_date") / 7 + 1).cast("long") - F.col("n_rows"),
        )
        .select(*SERIES, "first_date", "last_date", "n_rows", "n_missing", "n_gaps")
    )


def rolling_mean(current: DataFrame, weeks: int = 4) -> DataFrame:
    """Trailing mean over calendar weeks: rows dated from date - 7(weeks-1)
    days to date, so a gap shortens the window."""
    days = F.unix_date("date")
    w = Window.partitionBy(*SERIES).orderBy(days).rangeBetween(-7 * (weeks - 1), 0)
    y = F.col("weekly_sales")
    return current.select(
        *SERIES, "date", "weekly_sales",
        F.count(y).over(w).cast("int").alias("n_window"),
        (F.sum(y.cast("decimal(18,2)")).over(w).cast("double") / F.count(y).over(w))
        .alias("mean_4w"),
    )


def same_week_last_year(current: DataFrame, days_back: int = 364) -> DataFrame:
    """Each current amount beside the same series' amount exactly
    ``days_back`` days earlier, found with a range window frame instead of
    a self-join."""
    w = Window.partitionBy(*SERIES).orderBy(F.unix_date("date")).rangeBetween(
        -days_back, -days_back)
    last = F.max("weekly_sales").over(w)
    return current.select(*SERIES, "date", "weekly_sales", last.alias("last_year_sales")) \
        .withColumn("change", F.col("weekly_sales") - F.col("last_year_sales"))


def _train_split(rows: DataFrame, horizon: int) -> DataFrame:
    return (
        with_positions(rows)
        .withColumn("m", F.col("n") - horizon)
        .withColumn("is_holdout", F.col("position") > F.col("m"))
        .withColumn("step", F.when(F.col("is_holdout"), F.col("position") - F.col("m"))
                    .cast("int"))
    )


def naive_forecast(current: DataFrame, horizon: int = 12) -> DataFrame:
    """Random-walk forecast of every series' holdout rows from its training
    rows: the last training value, with a band widening with sqrt(step)."""
    rows = _train_split(positive_rows(current), horizon)
    w, whole = _series_window("position"), _whole_series()
    y = F.col("weekly_sales")
    train = F.col("position") <= F.col("m")
    diff2 = F.pow(y - F.lag(y).over(w), 2)
    rows = (
        rows.withColumn("_d2", F.when(train & (F.col("position") >= 2), diff2))
        .withColumn("_s2", F.avg("_d2").over(whole))
        .withColumn("forecast", F.max(F.when(F.col("position") == F.col("m"), y)).over(whole))
    )
    half = F.lit(Z95) * F.sqrt(F.col("_s2") * F.col("step"))
    return (
        rows.where(F.col("is_holdout") & (F.col("m") >= 2))
        .select(*SERIES, "date", "step", "forecast",
                (F.col("forecast") - half).alias("lower"),
                (F.col("forecast") + half).alias("upper"))
    )


def seasonal_naive(current: DataFrame, horizon: int = 12, period: int = SEASON) -> DataFrame:
    """Seasonal random walk on every series with at least ``period`` + 1
    training rows: the forecast of holdout row h is the value ``period``
    rows earlier, with a constant band from the training seasonal
    differences. Returns every model row of those series."""
    rows = _train_split(positive_rows(current), horizon)
    w, whole = _series_window("position"), _whole_series()
    y = F.col("weekly_sales")
    lagged = F.lag(y, period).over(w)
    train = F.col("position") <= F.col("m")
    rows = (
        rows.withColumn("_lag", lagged)
        .withColumn("_d2", F.when(train & (F.col("position") > period),
                                  F.pow(y - F.col("_lag"), 2)))
        .withColumn("_s2", F.avg("_d2").over(whole))
        .where(F.col("m") > period)
    )
    half = F.lit(Z95) * F.sqrt(F.col("_s2"))
    fc = F.when(F.col("is_holdout"), F.col("_lag"))
    return rows.select(
        *SERIES, "date", "position", "step", "is_holdout",
        F.col("weekly_sales").alias("observed"),
        fc.alias("forecast"),
        F.when(F.col("is_holdout"), F.col("_lag") - half).alias("lower"),
        F.when(F.col("is_holdout"), F.col("_lag") + half).alias("upper"),
        F.when(F.col("is_holdout"), half).alias("_half"),
    )


def seasonal_naive_forecast(current: DataFrame, horizon: int = 12) -> DataFrame:
    """Seasonal random-walk forecast rows of the holdout only."""
    return seasonal_naive(current, horizon).where(F.col("is_holdout")).select(
        *SERIES, "date", "step", "forecast", "lower", "upper")


def forecast_vs_observed(current: DataFrame, horizon: int = 12) -> DataFrame:
    """Whole history of every series beside its seasonal random-walk
    forecast and band on the holdout rows."""
    return seasonal_naive(current, horizon).select(
        *SERIES, "date", "observed", "is_holdout", "forecast", "lower", "upper")


def seasonal_naive_accuracy(current: DataFrame, horizon: int = 12) -> DataFrame:
    """RMSE, MAE, MAPE and band coverage of every series' seasonal
    random-walk forecast over its holdout rows."""
    rows = seasonal_naive(current, horizon).where(F.col("is_holdout"))
    err = F.col("observed") - F.col("forecast")
    return rows.groupBy(*SERIES).agg(
        F.count("*").cast("int").alias("n_points"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.abs(err) / F.col("observed")).alias("mape"),
        F.avg(F.when(F.abs(err) <= F.col("_half"), 1.0).otherwise(0.0)).alias("coverage"),
    )


def mean_baseline_rmse(current: DataFrame, horizon: int = 12) -> DataFrame:
    """Overall error of predicting each holdout row by its series' training
    mean (series with at least one training row)."""
    rows = _train_split(positive_rows(current), horizon).where(F.col("m") >= 1)
    train_mean = F.avg(F.when(~F.col("is_holdout"), F.col("weekly_sales"))).over(_whole_series())
    err = F.col("weekly_sales") - F.col("_mean")
    return (
        rows.withColumn("_mean", train_mean)
        .where(F.col("is_holdout"))
        .agg(F.count("*").alias("n_rows"), F.sqrt(F.avg(err * err)).alias("rmse"),
             F.avg(F.abs(err)).alias("mae"))
    )


def adf_lag0(current: DataFrame) -> DataFrame:
    """Dickey-Fuller statistic with no lagged differences for every series
    of at least four model rows: the t-value of the slope of y[t] - y[t-1]
    on y[t-1], in closed form from per-series co-moments."""
    rows = with_positions(positive_rows(current))
    w = _series_window("position")
    ylag = F.lag("weekly_sales").over(w)
    pairs = rows.select(*SERIES, "n", ylag.alias("x"),
                        (F.col("weekly_sales") - ylag).alias("dy"))
    agg = pairs.where(F.col("x").isNotNull()).groupBy(*SERIES).agg(
        F.first("n").alias("n"),
        F.regr_sxx("dy", "x").alias("sxx"),
        F.regr_sxy("dy", "x").alias("sxy"),
        F.regr_syy("dy", "x").alias("syy"),
    )
    ssr = F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")
    se = F.sqrt(ssr / (F.col("n") - 3) / F.col("sxx"))
    stat = F.when((F.col("sxx") > 0) & (ssr > 0), (F.col("sxy") / F.col("sxx")) / se)
    return agg.where(F.col("n") >= 4).select(
        *SERIES, (F.col("n") - 1).cast("int").alias("n_obs"), stat.alias("adf_stat"))
