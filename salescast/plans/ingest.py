"""Ingest and build jobs: clean tables, the merged sales table, the model
table and the batch upsert of late and corrected records.

Outputs are written below the shared folder named by
``spark.checkpoint.dir`` and read back, so the returned DataFrame is the
written table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from salescast.operators.current import latest_per_key, valid_sales
from salescast.operators.merge import merged_sales, model_table
from salescast.plans.sql_common import MERGED_SALES_CTE
from salescast.session import new_work_path
from salescast.sources import RetailTables
from salescast.sources import ingest as jobs
from salescast.sources.schemas import SALES_SCHEMA
from salescast.sources.tables import _nullable
from salescast.sources.tables_io import (
    STORE_BUCKETS,
    read_week_buckets,
    write_table,
    write_week_buckets,
)

UPSERT_CUTOFF = datetime(2017, 1, 1, tzinfo=timezone.utc)


def ingest_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean store table, repeated deliveries dropped."""
    raw = RetailTables.load(spark, data_dir).stores
    return jobs.ingest_stores(spark, raw, new_work_path(spark, "stores"))


INGEST_STORES_SQL = "SELECT DISTINCT store, type, size FROM stores"


def ingest_store_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean indicator table, repeated deliveries dropped."""
    raw = RetailTables.load(spark, data_dir).store_features
    return jobs.ingest_store_features(spark, raw, new_work_path(spark, "store_features"))


INGEST_STORE_FEATURES_SQL = "SELECT DISTINCT * FROM store_features"


def ingest_forecast_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast request table, key checked."""
    raw = RetailTables.load(spark, data_dir).forecast_weeks
    return jobs.ingest_forecast_weeks(spark, raw, new_work_path(spark, "forecast_weeks"))


INGEST_FORECAST_WEEKS_SQL = "SELECT store, dept, date, is_holiday FROM forecast_weeks"


def ingest_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales table: latest valid record per key; invalid records go to
    a quarantine table beside it."""
    t = RetailTables.load(spark, data_dir)
    base = new_work_path(spark, "weekly_sales")
    return jobs.ingest_weekly_sales(spark, t.weekly_sales, t.stores, f"{base}/clean",
                                    f"{base}/quarantine")


LATEST_VALID_SALES_SQL = """
SELECT store, dept, date, weekly_sales, is_holiday, received_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY store, dept, date
    ORDER BY received_at DESC, weekly_sales DESC NULLS LAST, is_holiday DESC NULLS LAST) AS rn
  FROM weekly_sales
  WHERE store IN (SELECT store FROM stores) AND dayofweek(date) = 5 AND is_holiday IS NOT NULL
) WHERE rn = 1
"""

INGEST_WEEKLY_SALES_SQL = LATEST_VALID_SALES_SQL


def upsert_weekly_sales(spark: SparkSession, data_dir: str,
                        cutoff: datetime = UPSERT_CUTOFF,
                        store_buckets: int = STORE_BUCKETS) -> DataFrame:
    """Build the clean sales table from records received before ``cutoff``,
    then merge all later records into it."""
    t = RetailTables.load(spark, data_dir)
    base = new_work_path(spark, "weekly_sales_upsert")
    table = f"{base}/table"
    before, after = jobs.split_by_arrival(t.weekly_sales, cutoff)
    write_week_buckets(spark, latest_per_key(valid_sales(before, t.stores)), table, store_buckets)
    jobs.upsert_weekly_sales(spark, table, f"{base}/staging-1", after, t.stores)
    return read_week_buckets(spark, table, _nullable(SALES_SCHEMA))


UPSERT_WEEKLY_SALES_SQL = LATEST_VALID_SALES_SQL


def build_merged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged sales table that the reports read."""
    t = RetailTables.load(spark, data_dir)
    path = new_work_path(spark, "merged_sales")
    merged = merged_sales(t.weekly_sales, t.store_features, t.stores)
    write_table(merged, path)
    return spark.read.parquet(path).select(*merged.columns)


BUILD_MERGED_SALES_SQL = f"WITH {MERGED_SALES_CTE}\nSELECT * FROM merged_sales"


def build_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model table: positive sales with encoded predictors."""
    t = RetailTables.load(spark, data_dir)
    path = new_work_path(spark, "model_table")
    model = model_table(merged_sales(t.weekly_sales, t.store_features, t.stores))
    write_table(model, path)
    return spark.read.parquet(path).select(*model.columns)


MODEL_ROWS_SQL_BODY = """
SELECT date, weekly_sales, store, dept, CAST(is_holiday AS INTEGER) AS is_holiday,
       temperature, fuel_price, cpi, unemployment, size,
       CASE WHEN type IS NULL THEN NULL WHEN type = 'A' THEN 1.0 ELSE 0.0 END AS type_a,
       CASE WHEN type IS NULL THEN NULL WHEN type = 'B' THEN 1.0 ELSE 0.0 END AS type_b,
       CASE WHEN type IS NULL THEN NULL WHEN type = 'C' THEN 1.0 ELSE 0.0 END AS type_c,
       CAST(year(date) AS INTEGER) AS year, CAST(weekofyear(date) AS INTEGER) AS week
FROM merged_sales WHERE weekly_sales > 0"""

BUILD_MODEL_TABLE_SQL = f"WITH {MERGED_SALES_CTE}\n{MODEL_ROWS_SQL_BODY}"
