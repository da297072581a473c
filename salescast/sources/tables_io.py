"""Writing clean tables and merging new records into them.

Tables are Parquet folders. The sales tables are partitioned by week
(``date``) and by a bucket of the store number: a late or corrected record
touches one bucket of one week, so a merge reads and rewrites only the
touched (week, bucket) partitions, never the whole table or a whole week.
The number of buckets is given when a table is created and kept
in a small metadata file beside the data so later merges use the same
layout. All departments of a store-week share a partition.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

BUCKET = "store_bucket"
#: Buckets of stores that each week of a table is split into. Choose it when a table is
#: first written, so that one week of a bucket stays near 256 MB.
STORE_BUCKETS = 1
_META = "_salescast_layout"
_COMPLETE = "_salescast_complete"
_NULL_WEEK = "__HIVE_DEFAULT_PARTITION__"


def with_store_bucket(df: DataFrame, buckets: int) -> DataFrame:
    """Add the store bucket partition column."""
    return df.withColumn(BUCKET, F.pmod(F.xxhash64("store"), F.lit(buckets)).cast("int"))


def bucketed_schema(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(BUCKET, IntegerType(), True)])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _write_note(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()


def write_layout(spark: SparkSession, table_path: str, buckets: int) -> None:
    _write_note(spark, f"{table_path}/{_META}", str(buckets))


def read_layout(spark: SparkSession, table_path: str) -> int:
    fs, p = _fs(spark, f"{table_path}/{_META}")
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream))
    value = int(reader.readLine())
    reader.close()
    return value


def write_week_buckets(spark: SparkSession, df: DataFrame, path: str, buckets: int) -> None:
    """Write a sales-like table partitioned by (week, store bucket)."""
    write_table(with_store_bucket(df, buckets), path, ["date", BUCKET])
    write_layout(spark, path, buckets)


def read_week_buckets(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a (week, store bucket) table with ``schema`` (no bucket column)."""
    return read_written(spark, path, bucketed_schema(schema)).select(*schema.fieldNames())


def written_weeks(spark: SparkSession, path: str) -> DataFrame:
    """The weeks (``date``) that a (week, store bucket) table holds, from the names of its
    folders, without reading a record."""
    fs, p = _fs(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    weeks = [name.removeprefix("date=") for name in names if name.startswith("date=") and _NULL_WEEK not in name]
    return spark.range(1).select(F.explode(F.lit(weeks).cast("array<date>")).alias("date"))


def upsert_week_buckets(spark: SparkSession, table_path: str, staging_path: str,
                        updates: DataFrame, schema: StructType,
                        combine: Callable[[DataFrame], DataFrame],
                        buckets: int = 1) -> str:
    """Merge ``updates`` (``schema`` columns) into a (week, store bucket)
    table, creating it with ``buckets`` buckets when it does not exist.
    Returns the path holding the new content of the touched partitions."""
    fresh = not path_exists(spark, f"{table_path}/{_META}")
    if fresh:
        write_layout(spark, table_path, buckets)
    else:
        buckets = read_layout(spark, table_path)
    cols = schema.fieldNames()

    def combine_keep_bucket(rows: DataFrame) -> DataFrame:
        return with_store_bucket(combine(rows.drop(BUCKET)).select(*cols), buckets)

    return upsert_partitions(spark, table_path, staging_path,
                             with_store_bucket(updates.select(*cols), buckets),
                             bucketed_schema(schema), ["date", BUCKET], combine_keep_bucket,
                             fresh)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to ``path``, replacing what is there.

    A partitioned write is rebalanced on the partition columns first:
    adaptive execution groups each partition value into few tasks (one
    file each) and splits a very large value over several, instead of
    every task writing a small file for every value.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace only the partitions of ``path`` present in ``df``."""
    (df.hint("rebalance", *partition_cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols)
     .parquet(path))


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by ``write_table`` with its declared schema and
    column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder; for folders that the calling job has made itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def upsert_partitions(spark: SparkSession, table_path: str, staging_path: str,
                      updates: DataFrame, schema: StructType, partition_cols: list[str],
                      combine: Callable[[DataFrame], DataFrame],
                      fresh: bool | None = None) -> str:
    """Merge ``updates`` into a partitioned table, rewriting only the
    partitions the updates touch.

    ``schema`` includes the partition columns, which ``updates`` carry.
    ``combine`` reduces existing rows of the touched partitions plus the
    updates to the rows to keep (for example, the latest record per key),
    keeping the partition columns; it must be idempotent, so that merging
    the same updates twice changes nothing and a replayed micro-batch is
    harmless. The combined rows are first written to ``staging_path`` -
    Spark cannot overwrite the files it is reading - and then replace the
    touched partitions with dynamic partition overwrite. That deletes old
    partitions before it moves the new ones in, so a merge that was stopped
    there must be repeated with the same ``staging_path``: a complete copy is
    published again, without reading the damaged table. The path must
    therefore belong to these updates alone. A ``fresh`` table
    (by default: one whose folder does not exist) has nothing to merge with,
    so its rows are written directly. Returns the path holding the new
    content of exactly the touched partitions (the staging copy, or the
    table itself when it was new).
    """
    cols = schema.fieldNames()
    updates = updates.select(*cols)
    if fresh is None:
        fresh = not path_exists(spark, table_path)
    if fresh:
        write_partitions(combine(updates).select(*cols), table_path, partition_cols)
        return table_path
    if not path_exists(spark, f"{staging_path}/{_COMPLETE}"):
        # The range of the first partition column prunes the scan; the join
        # keeps just the touched partitions, nulls included. Both need one list of them,
        # kept so that the updates are read once for it.
        first = F.col(partition_cols[0])
        touched = updates.select(*[F.col(c).alias(f"_{c}") for c in partition_cols]).distinct().persist()
        try:
            low, high = touched.agg(F.min(f"_{partition_cols[0]}"), F.max(f"_{partition_cols[0]}")).first()
            same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in partition_cols])
            existing = (read_written(spark, table_path, schema)
                        .where(first.between(low, high) | first.isNull())
                        .join(touched, same, "left_semi"))
            merged = combine(existing.unionByName(updates))
            write_table(merged.select(*cols), staging_path, partition_cols)
        finally:
            touched.unpersist()
        _write_note(spark, f"{staging_path}/{_COMPLETE}", "")
    write_partitions(read_written(spark, staging_path, schema), table_path, partition_cols)
    return staging_path


def assert_unique_key(df: DataFrame, key: list[str], not_null: list[str], name: str) -> None:
    """Fail when a key repeats or a required column is null.

    Both checks are distributed aggregations that stop at the first
    offending row; nothing but a row count reaches the driver.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in not_null])
    nulls = df.where(any_null).limit(1).count()
    if nulls:
        raise ValueError(f"{name}: a required column is null")
    repeats = df.groupBy(*key).count().where(F.col("count") > 1).limit(1).count()
    if repeats:
        raise ValueError(f"{name}: key {key} occurs more than once")
