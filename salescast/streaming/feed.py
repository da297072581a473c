"""Streaming jobs over the sales feed.

The feed lands as Parquet files in arrival order. Each job reads it with
``readStream`` (declared schema, optionally a bounded number of files per
micro-batch) and merges every micro-batch into tables partitioned by week
with ``foreachBatch``. The merges are idempotent - a replayed micro-batch
changes nothing - and the stream's progress is kept in a checkpoint in the
shared folder, so a stop and restart at any point neither loses nor double
counts a record.

The per-key state lives in tables, not in executor memory: the latest
record per key (or the distinct late records) of every touched week is
re-read and merged, so state grows with the data without any task or the
driver holding it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampType,
)

from salescast.operators.current import latest_per_key, valid_sales
from salescast.operators.quality import LATE_AFTER_DAYS, late_only, late_rows_by_week
from salescast.operators.reports import store_week_totals
from salescast.sources.schemas import SALES_SCHEMA
from salescast.sources.tables import _nullable
from salescast.sources.tables_io import (
    BUCKET,
    path_exists,
    read_layout,
    read_week_buckets,
    read_written,
    remove_path,
    upsert_week_buckets,
    with_store_bucket,
    write_partitions,
)

FEED_SCHEMA = _nullable(SALES_SCHEMA)
_TYPES = {"bigint": LongType(), "date": DateType(), "double": DoubleType(),
          "boolean": BooleanType(), "timestamp": TimestampType(), "int": IntegerType()}


def _schema(ddl: str) -> StructType:
    fields = [f.split() for f in ddl.split(",")]
    return StructType([StructField(name, _TYPES[typ], True) for name, typ in fields])


TOTALS_SCHEMA = _schema(
    "store bigint, date date, total_sales double, n_depts bigint, is_holiday boolean")
LATE_BY_WEEK_SCHEMA = _schema("date date, n_late bigint, max_delay_days int")


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one streaming job below a shared base folder."""

    base: str

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/checkpoint"

    @property
    def state(self) -> str:
        return f"{self.base}/state"

    @property
    def result(self) -> str:
        return f"{self.base}/result"

    @property
    def staging(self) -> str:
        # Below the checkpoint, as both number the same micro-batches.
        return f"{self.checkpoint}/staging"


class StagedBatches:
    """Where each micro-batch of a running stream stages its merge.

    A replayed micro-batch gets the folder of its first try, so a merge that
    was interrupted is published again. When a micro-batch begins, the ones
    before it are committed, and the folders that this run made for them go.
    """

    def __init__(self, spark: SparkSession, paths: StreamPaths) -> None:
        self.spark, self.folder = spark, paths.staging
        self.made: list[str] = []

    def begin(self, batch_id: int) -> str:
        path = f"{self.folder}/batch={batch_id}"
        for old in [p for p in self.made if p != path]:
            remove_path(self.spark, old)
            self.made.remove(old)
        if path not in self.made and not path_exists(self.spark, path):
            self.made.append(path)
        return path


def read_feed(spark: SparkSession, source: str, max_files_per_trigger: int | None = None
              ) -> DataFrame:
    """The sales feed as a stream: Parquet files under ``source`` (a folder
    or a file pattern), read with the declared schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(stream: DataFrame, handler, paths: StreamPaths, name: str,
         available_now: bool) -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", paths.checkpoint)
              .queryName(name))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_latest_sales(spark: SparkSession, source: str, stores: DataFrame,
                       paths: StreamPaths, max_files_per_trigger: int | None = None,
                       available_now: bool = True, store_buckets: int = 1) -> StreamingQuery:
    """Keep the latest valid record per (store, dept, date) in the result
    table (partitioned by week and store bucket), upserting every
    micro-batch."""
    staged = StagedBatches(spark, paths)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            upsert_week_buckets(spark, paths.result, staged.begin(batch_id),
                                valid_sales(batch, stores), FEED_SCHEMA, latest_per_key,
                                store_buckets)
        finally:
            batch.unpersist()

    return _run(read_feed(spark, source, max_files_per_trigger), handle, paths,
                "weekly_sales_latest", available_now)


def start_store_week_totals(spark: SparkSession, source: str, paths: StreamPaths,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True,
                            store_buckets: int = 1) -> StreamingQuery:
    """Maintain total sales per (store, week): a restatement replaces its
    key's earlier amount and a late record updates its week.

    State: the latest record per key (no validation), partitioned by week
    and store bucket, so all departments of a store-week share a partition.
    Every micro-batch merges into the state, then recomputes the totals of
    the touched (week, bucket) partitions from their new content and
    replaces those partitions of the result.
    """
    staged = StagedBatches(spark, paths)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            touched = upsert_week_buckets(spark, paths.state, staged.begin(batch_id),
                                          batch, FEED_SCHEMA, latest_per_key, store_buckets)
            # The new content of the touched (week, bucket) partitions holds
            # every department of the touched store-weeks.
            buckets = read_layout(spark, paths.state)
            current = read_week_buckets(spark, touched, FEED_SCHEMA)
            totals = with_store_bucket(
                store_week_totals(current).select(*TOTALS_SCHEMA.fieldNames()), buckets)
            write_partitions(totals, paths.result, ["date", BUCKET])
        finally:
            batch.unpersist()

    return _run(read_feed(spark, source, max_files_per_trigger), handle, paths,
                "store_week_totals", available_now)


def start_late_rows_by_week(spark: SparkSession, source: str, paths: StreamPaths,
                            days: int = LATE_AFTER_DAYS,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True,
                            store_buckets: int = 1) -> StreamingQuery:
    """Count, per sales week, the distinct records that arrived more than
    ``days`` days after the week's date, with the largest delay.

    State: the distinct late records, partitioned by week, so a repeat that
    arrives in a later micro-batch is not counted twice.
    """
    staged = StagedBatches(spark, paths)

    def handle(batch: DataFrame, batch_id: int) -> None:
        late = late_only(batch, days).persist()
        try:
            upsert_week_buckets(spark, paths.state, staged.begin(batch_id), late,
                                FEED_SCHEMA, lambda df: df.dropDuplicates(), store_buckets)
            touched = [r[0] for r in late.select("date").distinct().collect()]
            rows = read_week_buckets(spark, paths.state, FEED_SCHEMA).where(
                F.col("date").isin(touched))
            counts = late_rows_by_week(rows, days)
            write_partitions(counts.select(*LATE_BY_WEEK_SCHEMA.fieldNames()), paths.result,
                             ["date"])
        finally:
            late.unpersist()

    return _run(read_feed(spark, source, max_files_per_trigger), handle, paths,
                "late_rows_by_week", available_now)


def read_result(spark: SparkSession, paths: StreamPaths, schema: StructType,
                bucketed: bool = True) -> DataFrame:
    """The result table of a streaming job (empty before its first write);
    ``bucketed`` when it is partitioned by week and store bucket."""
    if not path_exists(spark, paths.result):
        return spark.createDataFrame([], schema)
    if bucketed:
        return read_week_buckets(spark, paths.result, schema)
    return read_written(spark, paths.result, schema)


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an available-now stream has processed its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
