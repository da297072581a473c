"""Data-quality jobs over the raw deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.operators import quality as ops
from salescast.operators.current import current_sales, quarantined_sales
from salescast.operators.profile import approx_group_quantiles
from salescast.session import new_work_path
from salescast.sources import RetailTables


def duplicate_sales_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales keys delivered more than once: exact repeats or restatements."""
    return ops.duplicate_sales_keys(RetailTables.load(spark, data_dir).weekly_sales)


DUPLICATE_SALES_KEYS_SQL = """
WITH per_record AS (
  SELECT store, dept, date, weekly_sales, is_holiday, received_at, COUNT(*) AS c
  FROM weekly_sales GROUP BY ALL
)
SELECT store, dept, date, SUM(c) AS n_records, COUNT(*) AS n_distinct,
       MIN(received_at) AS first_received, MAX(received_at) AS last_received
FROM per_record GROUP BY store, dept, date HAVING SUM(c) > 1
"""


def sales_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and final amount of every restated sales key."""
    return ops.sales_corrections(RetailTables.load(spark, data_dir).weekly_sales)


SALES_CORRECTIONS_SQL = """
WITH per_instant AS (
  SELECT store, dept, date, received_at, MAX(weekly_sales) AS amount
  FROM weekly_sales GROUP BY ALL
),
k AS (
  SELECT store, dept, date,
         max(CASE WHEN rn_first = 1 THEN amount END) AS first_sales,
         max(CASE WHEN rn_last = 1 THEN amount END) AS final_sales, COUNT(*) AS n_versions
  FROM (
    SELECT *, row_number() OVER (PARTITION BY store, dept, date ORDER BY received_at) AS rn_first,
           row_number() OVER (PARTITION BY store, dept, date ORDER BY received_at DESC) AS rn_last
    FROM per_instant
  ) GROUP BY ALL HAVING COUNT(*) >= 2
)
SELECT store, dept, date, first_sales, final_sales, final_sales - first_sales AS change,
       n_versions
FROM k
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales records that arrived more than seven days after their Friday."""
    return ops.late_records(RetailTables.load(spark, data_dir).weekly_sales)


_LATE_SQL = """
SELECT DISTINCT store, dept, date, received_at, weekly_sales,
       CAST(floor((epoch_us(received_at) - CAST(date - DATE '1970-01-01' AS BIGINT)
              * 86400000000) / 86400000000) AS INTEGER) AS delay_days
FROM (SELECT DISTINCT * FROM weekly_sales)
WHERE epoch_us(received_at) - CAST(date - DATE '1970-01-01' AS BIGINT) * 86400000000
      > 7 * 86400000000
"""

LATE_ARRIVALS_SQL = _LATE_SQL


def feature_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-weeks delivered more than once in the indicator table."""
    return ops.feature_duplicates(RetailTables.load(spark, data_dir).store_features)


FEATURE_DUPLICATES_SQL = """
WITH per_row AS (SELECT *, COUNT(*) AS c FROM store_features GROUP BY ALL)
SELECT store, date, SUM(c) AS n_rows, COUNT(*) = 1 AS identical
FROM per_row GROUP BY store, date HAVING SUM(c) > 1
"""


def markdown_missing_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each markdown column is missing, overall and after its
    first reported value."""
    return ops.markdown_missing_share(RetailTables.load(spark, data_dir).store_features)


MARKDOWN_MISSING_SHARE_SQL = "WITH f AS (SELECT DISTINCT * FROM store_features)\n" + \
    "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS column_name, COUNT(*) AS n_rows,
       COUNT(*) - COUNT({c}) AS n_null, (COUNT(*) - COUNT({c})) / COUNT(*) AS null_share,
       (SELECT MIN(date) FROM f WHERE {c} IS NOT NULL) AS first_date,
       (SELECT CASE WHEN COUNT(*) > 0 THEN (COUNT(*) - COUNT({c})) / COUNT(*) END FROM f
        WHERE date >= (SELECT MIN(date) FROM f WHERE {c} IS NOT NULL)) AS null_share_after
FROM f""" for c in ["markdown1", "markdown2", "markdown3", "markdown4", "markdown5"])


def quarantined_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table, the sales records that fail validation with
    the first rule broken, and return it."""
    t = RetailTables.load(spark, data_dir)
    path = new_work_path(spark, "quarantined_sales")
    quarantined_sales(t.weekly_sales, t.stores).write.parquet(path)
    return spark.read.parquet(path)


QUARANTINED_SALES_ROWS_SQL = """
SELECT store, dept, date, weekly_sales, is_holiday, received_at,
       CASE WHEN store NOT IN (SELECT store FROM stores) THEN 'unknown_store'
            WHEN dayofweek(date) <> 5 THEN 'not_friday'
            WHEN is_holiday IS NULL THEN 'missing_flag' END AS reason
FROM (SELECT DISTINCT * FROM weekly_sales)
WHERE store NOT IN (SELECT store FROM stores) OR dayofweek(date) <> 5 OR is_holiday IS NULL
"""


def approx_dept_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of weekly sales per
    department across stores."""
    current = current_sales(RetailTables.load(spark, data_dir).weekly_sales)
    return approx_group_quantiles(current, "dept", "weekly_sales", [0.1, 0.5, 0.9],
                                  ["p10", "p50", "p90"])
