"""Ingest jobs: raw deliveries to clean tables.

Each job reads with the declared schema, applies the table's cleaning rule
and writes the result; running a job twice on the same input writes the same
table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators.current import (
    SALES_KEY,
    distinct_store_features,
    distinct_stores,
    latest_per_key,
    quarantined_sales,
    valid_sales,
)
from salescast.sources.schemas import (
    FORECAST_WEEKS_SCHEMA,
    SALES_SCHEMA,
    STORE_FEATURES_SCHEMA,
    STORES_SCHEMA,
)
from salescast.sources.tables import _nullable
from salescast.sources.tables_io import (
    STORE_BUCKETS,
    assert_unique_key,
    read_week_buckets,
    read_written,
    upsert_week_buckets,
    write_table,
    write_week_buckets,
)

QUARANTINE_SCHEMA_EXTRA = "reason"


def ingest_stores(spark: SparkSession, raw: DataFrame, out_path: str) -> DataFrame:
    """Clean store master: repeated deliveries counted once."""
    write_table(distinct_stores(raw), out_path)
    return read_written(spark, out_path, _nullable(STORES_SCHEMA))


def ingest_store_features(spark: SparkSession, raw: DataFrame, out_path: str) -> DataFrame:
    """Clean indicator table: one row per (store, date), markdowns kept."""
    write_table(distinct_store_features(raw), out_path)
    return read_written(spark, out_path, _nullable(STORE_FEATURES_SCHEMA))


def ingest_forecast_weeks(spark: SparkSession, raw: DataFrame, out_path: str) -> DataFrame:
    """Forecast request table; fails before writing on a repeated
    (store, dept, date) or a null in any column."""
    assert_unique_key(raw, SALES_KEY, list(FORECAST_WEEKS_SCHEMA.fieldNames()), "forecast_weeks")
    write_table(raw, out_path)
    return read_written(spark, out_path, _nullable(FORECAST_WEEKS_SCHEMA))


def ingest_weekly_sales(spark: SparkSession, raw: DataFrame, stores: DataFrame,
                        out_path: str, quarantine_path: str,
                        store_buckets: int = STORE_BUCKETS) -> DataFrame:
    """Clean sales table: invalid records set aside with their reason, and
    the latest valid record per (store, dept, date) written partitioned by
    week and store bucket."""
    write_table(quarantined_sales(raw, stores), quarantine_path)
    write_week_buckets(spark, latest_per_key(valid_sales(raw, stores)), out_path, store_buckets)
    return read_week_buckets(spark, out_path, _nullable(SALES_SCHEMA))


def upsert_weekly_sales(spark: SparkSession, table_path: str, staging_path: str,
                        batch: DataFrame, stores: DataFrame) -> None:
    """Merge a batch of raw records into the clean sales table.

    Valid records of the batch are combined with the table's rows of the
    weeks they touch, keeping the latest record per key: a new key is
    inserted, an existing key is replaced only by a later record, and an
    older record never overwrites a newer one. Merging the same batch again
    changes nothing.
    """
    upsert_week_buckets(spark, table_path, staging_path, valid_sales(batch, stores),
                        _nullable(SALES_SCHEMA), latest_per_key)


def split_by_arrival(raw: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Records received before ``cutoff`` (a time-zone aware instant) and
    those received at or after it."""
    if cutoff.tzinfo is None:
        raise ValueError("cutoff must carry a time zone")
    micros = int(round(cutoff.timestamp() * 1_000_000))
    ts = F.timestamp_micros(F.lit(micros))
    return raw.where(F.col("received_at") < ts), raw.where(F.col("received_at") >= ts)
