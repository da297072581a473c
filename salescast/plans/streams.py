"""Streaming jobs run over the whole sales feed of a data folder: each
starts an available-now stream, waits for it to finish and returns its
result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.session import new_work_path
from salescast.sources import RetailTables
from salescast.sources.tables_io import STORE_BUCKETS
from salescast.streaming import feed


def _source(data_dir: str) -> str:
    # File streams take a folder or a glob; this glob matches the table
    # whether it is stored as one Parquet file or as a folder of files.
    return f"{data_dir.rstrip('/')}/weekly_sales.parque[t]"


def stream_weekly_sales_latest(spark: SparkSession, data_dir: str,
                               store_buckets: int = STORE_BUCKETS) -> DataFrame:
    """Always-current table of the latest valid record per key."""
    paths = feed.StreamPaths(new_work_path(spark, "stream_weekly_sales_latest"))
    t = RetailTables.load(spark, data_dir)
    feed.run_to_end(feed.start_latest_sales(spark, _source(data_dir), t.stores, paths,
                                            store_buckets=store_buckets))
    return feed.read_result(spark, paths, feed.FEED_SCHEMA)


def stream_store_week_totals(spark: SparkSession, data_dir: str,
                             store_buckets: int = STORE_BUCKETS) -> DataFrame:
    """Total sales per store and week, kept current by late and corrected
    records."""
    paths = feed.StreamPaths(new_work_path(spark, "stream_store_week_totals"))
    feed.run_to_end(feed.start_store_week_totals(spark, _source(data_dir), paths,
                                                 store_buckets=store_buckets))
    return feed.read_result(spark, paths, feed.TOTALS_SCHEMA).select(
        "store", "date", "total_sales", "n_depts")


def stream_late_rows_by_week(spark: SparkSession, data_dir: str,
                             store_buckets: int = STORE_BUCKETS) -> DataFrame:
    """Late records per sales week, counted as the feed streams in."""
    paths = feed.StreamPaths(new_work_path(spark, "stream_late_rows_by_week"))
    feed.run_to_end(feed.start_late_rows_by_week(spark, _source(data_dir), paths,
                                                 store_buckets=store_buckets))
    return feed.read_result(spark, paths, feed.LATE_BY_WEEK_SCHEMA, bucketed=False)


STREAM_WEEKLY_SALES_LATEST_SQL = """
SELECT store, dept, date, weekly_sales, is_holiday, received_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY store, dept, date
    ORDER BY received_at DESC, weekly_sales DESC NULLS LAST, is_holiday DESC NULLS LAST) AS rn
  FROM weekly_sales
  WHERE store IN (SELECT store FROM stores) AND dayofweek(date) = 5 AND is_holiday IS NOT NULL
) WHERE rn = 1
"""

STREAM_STORE_WEEK_TOTALS_SQL = """
WITH current_sales AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY store, dept, date
      ORDER BY received_at DESC, weekly_sales DESC NULLS LAST, is_holiday DESC NULLS LAST) AS rn
    FROM weekly_sales
  ) WHERE rn = 1
)
SELECT store, date,
       COALESCE(CAST(SUM(CAST(weekly_sales AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS total_sales,
       COUNT(*) AS n_depts
FROM current_sales GROUP BY store, date
"""

STREAM_LATE_ROWS_BY_WEEK_SQL = """
WITH late AS (
  SELECT date,
         CAST(floor((epoch_us(received_at) - CAST(date - DATE '1970-01-01' AS BIGINT)
                * 86400000000) / 86400000000) AS INTEGER) AS delay_days
  FROM (SELECT DISTINCT * FROM weekly_sales)
  WHERE epoch_us(received_at) - CAST(date - DATE '1970-01-01' AS BIGINT) * 86400000000
        > 7 * 86400000000
)
SELECT date, COUNT(*) AS n_late, MAX(delay_days) AS max_delay_days FROM late GROUP BY date
"""
