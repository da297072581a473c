"""Profiling jobs: table shapes, column profiles, date coverage, preview,
numeric descriptions, box-plot numbers, outliers and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.operators import profile as ops
from salescast.operators.merge import merged_sales
from salescast.operators.reports import date_coverage as coverage_of
from salescast.plans.sql_common import MERGED_SALES_CTE
from salescast.sources import TABLE_SCHEMAS, RetailTables

INPUT_ORDER = ["stores", "store_features", "weekly_sales", "forecast_weeks"]


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = RetailTables.load(spark, data_dir)
    return {name: getattr(t, name) for name in INPUT_ORDER}


def _merged(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RetailTables.load(spark, data_dir)
    return merged_sales(t.weekly_sales, t.store_features, t.stores)


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (repeats included) and columns of each input table."""
    return ops.table_shapes(_tables(spark, data_dir))


TABLE_SHAPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS n_rows, "
    f"CAST({len(TABLE_SCHEMAS[name].fields)} AS INTEGER) AS n_columns FROM {name}"
    for name in INPUT_ORDER
)


def column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and present/missing counts of every column of every input."""
    return ops.column_profiles(_tables(spark, data_dir))


COLUMN_PROFILES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, "
    f"CAST({i + 1} AS INTEGER) AS position, '{f.dataType.simpleString()}' AS data_type, "
    f"COUNT({f.name}) AS n_non_null, COUNT(*) - COUNT({f.name}) AS n_null FROM {name}"
    for name in INPUT_ORDER
    for i, f in enumerate(TABLE_SCHEMAS[name].fields)
)


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First/last date and distinct (Friday) dates of each dated input."""
    t = RetailTables.load(spark, data_dir)
    return coverage_of({
        "weekly_sales": t.weekly_sales,
        "store_features": t.store_features,
        "forecast_weeks": t.forecast_weeks,
    })


DATE_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, MIN(date) AS first_date, MAX(date) AS last_date, "
    f"COUNT(DISTINCT date) AS n_dates, "
    f"COUNT(DISTINCT CASE WHEN dayofweek(date) = 5 THEN date END) AS n_fridays FROM {name}"
    for name in ["weekly_sales", "store_features", "forecast_weeks"]
)


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five records of the sales feed in arrival order."""
    return ops.table_preview(RetailTables.load(spark, data_dir).weekly_sales)


TABLE_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY received_at NULLS FIRST, store NULLS FIRST,
         dept NULLS FIRST, date NULLS FIRST, weekly_sales NULLS FIRST) AS INTEGER) AS row_num,
       store, dept, date, weekly_sales, is_holiday, received_at
FROM weekly_sales
ORDER BY received_at NULLS FIRST, store NULLS FIRST, dept NULLS FIRST, date NULLS FIRST,
         weekly_sales NULLS FIRST
LIMIT 5
"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, spread, extremes and quartiles of merged numeric columns."""
    return ops.describe_numeric(_merged(spark, data_dir))


def _long_sql(columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM merged_sales"
        for c in columns)


DESCRIBE_NUMERIC_SQL = f"""
WITH {MERGED_SALES_CTE},
long_values AS ({_long_sql(ops.DESCRIBE_COLUMNS)})
SELECT column_name, COUNT(value) AS n, AVG(value) AS mean,
       CASE WHEN COUNT(value) >= 2 THEN stddev_samp(value) END AS std,
       MIN(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, MAX(value) AS max
FROM long_values GROUP BY column_name
"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact box-plot numbers of six merged columns."""
    return ops.box_stats(_merged(spark, data_dir))


_FENCES_SQL = f"""
WITH {MERGED_SALES_CTE},
long_values AS ({_long_sql(ops.BOX_COLUMNS)}),
q AS (
  SELECT column_name, COUNT(value) AS n, quantile_cont(value, 0.25) AS q1,
         quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
  FROM long_values WHERE value IS NOT NULL GROUP BY column_name
),
fences AS (
  SELECT *, q1 - 1.5 * (q3 - q1) AS lo_fence, q3 + 1.5 * (q3 - q1) AS hi_fence FROM q
)"""

BOX_STATS_SQL = _FENCES_SQL + """
SELECT f.column_name, f.n, f.q1, f.median, f.q3, f.lo_fence, f.hi_fence,
       MIN(CASE WHEN l.value BETWEEN f.lo_fence AND f.hi_fence THEN l.value END) AS lo_whisker,
       MAX(CASE WHEN l.value BETWEEN f.lo_fence AND f.hi_fence THEN l.value END) AS hi_whisker,
       COUNT(CASE WHEN l.value < f.lo_fence OR l.value > f.hi_fence THEN 1 END) AS n_outliers
FROM fences f JOIN long_values l ON l.column_name = f.column_name
WHERE l.value IS NOT NULL
GROUP BY f.column_name, f.n, f.q1, f.median, f.q3, f.lo_fence, f.hi_fence
"""


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers from approximate quartiles (rank error <= 0.01 n)."""
    return ops.approx_box_stats(_merged(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merged value outside its column's 1.5 IQR fences."""
    return ops.iqr_outliers(_merged(spark, data_dir))


IQR_OUTLIERS_SQL = f"""
WITH {MERGED_SALES_CTE},
q AS (
  SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM ({_long_sql(ops.BOX_COLUMNS)}) WHERE value IS NOT NULL GROUP BY column_name
),
wide_long AS (
""" + "\nUNION ALL\n".join(
    f"SELECT store, dept, date, '{c}' AS column_name, CAST({c} AS DOUBLE) AS value "
    f"FROM merged_sales" for c in ops.BOX_COLUMNS) + """
)
SELECT w.store, w.dept, w.date, w.column_name, w.value
FROM wide_long w JOIN q ON w.column_name = q.column_name
WHERE w.value < q.q1 - 1.5 * (q.q3 - q.q1) OR w.value > q.q3 + 1.5 * (q.q3 - q.q1)
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations among nine merged columns."""
    return ops.correlation_matrix(_merged(spark, data_dir))


def _correlation_sql(columns: list[str]) -> str:
    parts = []
    for x in columns:
        for y in columns:
            xs, ys = f"CAST({x} AS DOUBLE)", f"CAST({y} AS DOUBLE)"
            parts.append(
                f"SELECT '{x}' AS col_x, '{y}' AS col_y, CASE WHEN regr_count({ys}, {xs}) >= 2 "
                f"AND regr_sxx({ys}, {xs}) > 0 AND regr_syy({ys}, {xs}) > 0 THEN "
                f"regr_sxy({ys}, {xs}) / sqrt(regr_sxx({ys}, {xs}) * regr_syy({ys}, {xs})) "
                f"END AS corr FROM merged_sales")
    return f"WITH {MERGED_SALES_CTE}\n" + "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _correlation_sql(ops.CORRELATION_COLUMNS)
