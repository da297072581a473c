"""Descriptive aggregates over current and merged sales rows.

Money is summed as exact decimals (see ``salescast.functions.exact_sum``),
so totals do not depend on partitioning. Every aggregate is a partial
(map-side) aggregation followed by one shuffle of the partial results, so a
hot store is combined on the map side before it reaches a reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions import (
    calendar_year,
    exact_mean,
    is_friday,
    iso_week,
    scale_units,
    sum_or_zero,
)
from salescast.functions.columns import MONEY
from salescast.operators.current import distinct_stores
from salescast.operators.ranking import rank_desc_within


def _with_year(rows: DataFrame) -> DataFrame:
    return rows.withColumn("year", calendar_year("date"))


def _decimal_total(col: str = "weekly_sales") -> F.Column:
    # Sum kept as a decimal for a second level of aggregation.
    return F.sum(F.col(col).cast(MONEY))


def _to_double_or_zero(col: str) -> F.Column:
    return F.coalesce(F.col(col).cast("double"), F.lit(0.0))


def sales_in_year(rows: DataFrame, year: int) -> DataFrame:
    """Rows dated in one calendar year, as a date range that reaches the
    Parquet scan as pushed filters."""
    first, last = f"{year:04d}-01-01", f"{year:04d}-12-31"
    return rows.where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def store_types(merged: DataFrame) -> DataFrame:
    """Distinct (store, type) pairs."""
    return merged.select("store", "type").distinct()


def yearly_sales(current: DataFrame) -> DataFrame:
    """Total sales per calendar year, in millions."""
    return (
        _with_year(current).groupBy("year")
        .agg(scale_units(sum_or_zero("weekly_sales"), 1e6).alias("sales_millions"))
    )


def store_year_totals(current: DataFrame) -> DataFrame:
    """Exact decimal total per (year, store), the shared first level of the
    store reports. The aggregation happens before any join."""
    return _with_year(current).groupBy("year", "store").agg(_decimal_total().alias("_total"))


def store_yearly_sales(current: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales per (year, store) in millions with the store type.

    The sales are aggregated first and only the per-store totals meet the
    store master, in a left join, so stores missing from the master keep a
    null type.
    """
    totals = store_year_totals(current)
    types = distinct_stores(stores).select("store", "type")
    return totals.join(types, "store", "left").select(
        "year", "store", "type",
        scale_units(_to_double_or_zero("_total"), 1e6).alias("sales_millions"),
    )


def type_yearly_sales(current: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales per (store type, year) in millions and the number of stores."""
    totals = store_year_totals(current)
    types = distinct_stores(stores).select("store", "type")
    return (
        totals.join(types, "store", "left")
        .groupBy("type", "year")
        .agg(F.sum("_total").alias("_total"), F.count("*").alias("n_stores"))
        .select("type", "year",
                scale_units(_to_double_or_zero("_total"), 1e6).alias("sales_millions"),
                "n_stores")
    )


def dept_yearly_sales(current: DataFrame) -> DataFrame:
    """Total sales per (dept, year) across stores and the number of stores.

    Two aggregation levels replace a distinct count: (dept, year, store)
    first, then (dept, year).
    """
    return (
        _with_year(current).groupBy("dept", "year", "store")
        .agg(_decimal_total().alias("_total"))
        .groupBy("dept", "year")
        .agg(F.sum("_total").alias("_total"), F.count("*").alias("n_stores"))
        .select("dept", "year", _to_double_or_zero("_total").alias("total_sales"), "n_stores")
    )


def store_rank_by_year(current: DataFrame) -> DataFrame:
    """Stores ranked by yearly total; ties share a rank and skip the next.

    A year holds every store, so the ranking runs per value bucket of the
    year instead of one window task per year (see ``rank_desc_within``).
    """
    totals = store_year_totals(current).select(
        "year", "store", _to_double_or_zero("_total").alias("total_sales"))
    return rank_desc_within(totals, ["year"], "total_sales", "sales_rank").select(
        "year", "store", "total_sales", "sales_rank")


def dept_share_of_store(current: DataFrame) -> DataFrame:
    """Each department's share of its store's yearly sales.

    The store total is a window sum over the (store, year) partition of the
    already aggregated department totals, so no join is needed.
    """
    dept = _with_year(current).groupBy("store", "year", "dept").agg(
        _decimal_total().alias("_dept"))
    w = Window.partitionBy("store", "year")
    return (
        dept.withColumn("_store", F.sum("_dept").over(w))
        .select(
            "store", "year", "dept",
            _to_double_or_zero("_dept").alias("dept_sales"),
            _to_double_or_zero("_store").alias("store_sales"),
        )
        .withColumn(
            "share",
            F.when(F.col("store_sales") == 0, F.lit(None).cast("double"))
            .otherwise(F.col("dept_sales") / F.col("store_sales")),
        )
    )


def year_over_year_store_growth(current: DataFrame) -> DataFrame:
    """Each store's yearly total beside the previous calendar year's."""
    totals = store_year_totals(current).select(
        "store", "year", _to_double_or_zero("_total").alias("total_sales"))
    w = Window.partitionBy("store").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_total = F.lag("total_sales").over(w)
    prior = F.when(prev_year == F.col("year") - 1, prev_total)
    return (
        totals.withColumn("prior_sales", prior)
        .withColumn(
            "growth",
            F.when(F.col("prior_sales") > 0, F.col("total_sales") / F.col("prior_sales") - 1),
        )
    )


def holiday_lift_by_dept(current: DataFrame) -> DataFrame:
    """Mean holiday-week sales over mean other-week sales per department."""
    rows = current.where(F.col("is_holiday").isNotNull() & F.col("weekly_sales").isNotNull())
    holiday = F.when(F.col("is_holiday"), F.col("weekly_sales"))
    other = F.when(~F.col("is_holiday"), F.col("weekly_sales"))
    return (
        rows.groupBy("dept")
        .agg(exact_mean(holiday).alias("holiday_mean"), exact_mean(other).alias("other_mean"))
        .withColumn(
            "lift",
            F.when(F.col("other_mean") != 0, F.col("holiday_mean") / F.col("other_mean")),
        )
    )


def top_departments_per_store(current: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` departments with the highest total sales in each store.

    The ranking window runs over per-(store, dept) totals, so a store's
    partition holds one row per department, not its sales rows.
    """
    totals = current.groupBy("store", "dept").agg(sum_or_zero("weekly_sales").alias("total_sales"))
    w = Window.partitionBy("store").orderBy(F.desc("total_sales"), F.asc("dept"))
    return (
        totals.withColumn("rank_in_store", F.row_number().over(w).cast("int"))
        .where(F.col("rank_in_store") <= k)
        .select("store", "rank_in_store", "dept", "total_sales")
    )


def weekly_profile(current: DataFrame) -> DataFrame:
    """Mean sales per (calendar year, ISO week)."""
    return (
        current.groupBy(calendar_year("date").alias("year"), iso_week("date").alias("week"))
        .agg(exact_mean("weekly_sales").alias("mean_sales"), F.count("*").alias("n_rows"))
    )


def holiday_effect(current: DataFrame) -> DataFrame:
    """Mean sales of holiday and other weeks, in thousands."""
    return (
        current.where(F.col("is_holiday").isNotNull())
        .groupBy("is_holiday")
        .agg(scale_units(exact_mean("weekly_sales"), 1e3).alias("mean_thousands"),
             F.count("*").alias("n_rows"))
    )


def sales_by_value(merged: DataFrame, column: str) -> DataFrame:
    """Mean sales per exact value of an indicator column (no binning).

    Rows with a null value form no group.
    """
    return (
        merged.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(exact_mean("weekly_sales").alias("mean_sales"), F.count("*").alias("n_rows"))
    )


def mean_sales_by_date(current: DataFrame) -> DataFrame:
    """Mean positive sales per date and the number of series behind it."""
    return (
        current.where(F.col("weekly_sales") > 0)
        .groupBy("date")
        .agg(exact_mean("weekly_sales").alias("mean_sales"), F.count("*").alias("n_series"))
    )


def store_week_totals(current: DataFrame) -> DataFrame:
    """Total sales per (store, week) over departments.

    is_holiday is true if any department says true, else false if any says
    false, else null.
    """
    return current.groupBy("store", "date").agg(
        sum_or_zero("weekly_sales").alias("total_sales"),
        F.count("*").alias("n_depts"),
        F.max("is_holiday").alias("is_holiday"),
    )


def store_departments(current: DataFrame) -> DataFrame:
    """Departments each store reports, sorted, with their count.

    Rows are first reduced to one per (store, dept); the list per store is
    bounded by the number of department numbers.
    """
    return (
        current.groupBy("store", "dept").agg(F.count("*").alias("_n"))
        .groupBy("store")
        .agg(
            F.count("*").alias("n_depts"),
            F.array_sort(F.collect_list("dept")).alias("depts"),
            F.sum("_n").alias("n_rows"),
        )
    )


def unknown_store_rows(current: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores reporting sales but missing from the store master.

    The rows are aggregated per (store, dept) before the anti join, so only
    the small per-department summary meets the master.
    """
    per_dept = current.groupBy("store", "dept").agg(
        F.count("*").alias("_n"),
        F.min("date").alias("_first"),
        F.max("date").alias("_last"),
        _decimal_total().alias("_total"),
    )
    missing = per_dept.join(stores.select("store"), "store", "left_anti")
    return (
        missing.groupBy("store")
        .agg(
            F.sum("_n").alias("n_rows"),
            F.count("*").alias("n_depts"),
            F.min("_first").alias("first_date"),
            F.max("_last").alias("last_date"),
            F.sum("_total").alias("_total"),
        )
        .select("store", "n_rows", "n_depts", "first_date", "last_date",
                _to_double_or_zero("_total").alias("total_sales"))
    )


def nonpositive_sales(current: DataFrame) -> DataFrame:
    """Per series, the amounts forecasting drops: zero, negative or null."""
    y = F.col("weekly_sales")
    return (
        current.groupBy("store", "dept")
        .agg(
            F.count("*").alias("n_rows"),
            F.count(F.when(y < 0, 1)).alias("n_negative"),
            F.count(F.when(y == 0, 1)).alias("n_zero"),
            F.count(F.when(y.isNull(), 1)).alias("n_null"),
            sum_or_zero(F.when(y < 0, y)).alias("negative_total"),
        )
        .where((F.col("n_negative") + F.col("n_zero") + F.col("n_null")) > 0)
    )


def forecast_weeks_coverage(weeks: DataFrame, current: DataFrame) -> DataFrame:
    """Per requested series: weeks requested and the sales history behind it."""
    requested = weeks.groupBy("store", "dept").agg(
        F.count("*").alias("n_weeks"), F.min("date").alias("first_week"))
    history = (
        current.where(F.col("weekly_sales") > 0)
        .groupBy("store", "dept")
        .agg(F.count("*").alias("n_history"), F.max("date").alias("last_history"))
    )
    return (
        requested.join(history, ["store", "dept"], "left")
        .select(
            "store", "dept", "n_weeks", "first_week",
            F.coalesce("n_history", F.lit(0)).cast("long").alias("n_history"),
            "last_history",
        )
        .withColumn("cold_start", F.col("n_history") == 0)
    )


def feature_join_misses(current: DataFrame, features: DataFrame) -> DataFrame:
    """Current rows that find no indicator row, with the reason.

    One left join on (store, date) brings the indicator row's flag; a miss is
    a null sales flag, a missing store-week or a differing flag.
    """
    f = features.dropDuplicates(["store", "date"]).select(
        "store", "date", F.col("is_holiday").alias("_f_flag"), F.lit(True).alias("_f_row"))
    joined = current.join(f, ["store", "date"], "left")
    reason = (
        F.when(F.col("is_holiday").isNull(), F.lit("missing_flag"))
        .when(F.col("_f_row").isNull(), F.lit("no_store_week"))
        .when(F.col("_f_flag") != F.col("is_holiday"), F.lit("flag_differs"))
    )
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("store", "dept", "date", "is_holiday", "reason")
    )


def date_coverage(tables: dict[str, DataFrame]) -> DataFrame:
    """First and last date and distinct (Friday) dates per dated table.

    Each table is reduced to its distinct dates first, so the union holds
    at most one row per table and date.
    """
    parts = []
    for name, df in tables.items():
        dates = df.groupBy("date").agg(F.lit(1).alias("_one"))
        parts.append(
            dates.agg(
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
                F.count("date").alias("n_dates"),
                F.count(F.when(is_friday("date"), 1)).alias("n_fridays"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
