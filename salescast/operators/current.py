"""Current records of the sales feed.

The feed delivers records more than once: exact repeats, late records and
restatements of a key with a corrected amount. The valid amount of a
(store, dept, date) key is the latest received record; at one instant the
greatest amount wins and a null amount ranks lowest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.functions import is_friday

SALES_KEY = ["store", "dept", "date"]
SALES_COLUMNS = ["store", "dept", "date", "weekly_sales", "is_holiday", "received_at"]


def latest_within(sales: DataFrame, key: list[str] = SALES_KEY) -> DataFrame:
    """The latest record per key of rows that are partitioned by columns of it.

    Records of a key compare by instant, then amount, then flag, nulls lowest each
    time. So the result does not depend on the order rows are read in, and identical
    records collapse to one. A struct is compared on sorted rows: a task sorts its rows
    once, in memory that can spill, and they stay in the order of ``key`` for joins and
    windows that follow.
    """
    newest = F.max(F.struct("received_at", "weekly_sales", "is_holiday")).alias("newest")
    return sales.groupBy(*key).agg(newest).select(*SALES_KEY, "newest.weekly_sales", "newest.is_holiday", "newest.received_at")


def latest_per_key(sales: DataFrame) -> DataFrame:
    """The latest record per (store, dept, date) of a sales feed, with one shuffle."""
    return latest_within(sales.repartition(*SALES_KEY))


def current_sales(sales: DataFrame) -> DataFrame:
    """Current rows: the latest record per (store, dept, date), with no
    validation applied."""
    return latest_per_key(sales)


def current_series_rows(sales: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Current rows hash-partitioned by series (store, dept).

    Partitioning the feed by (store, dept) before taking the latest record
    per (store, dept, date) lets that aggregation, and every later window or
    grouped function per series, reuse one shuffle. A series has at most
    one row per week, so no partition grows with a hot store. With an
    explicit ``num_partitions`` adaptive execution keeps the count, which
    CPU-heavy per-series functions need.
    """
    spread = sales.repartition(num_partitions, "store", "dept") if num_partitions \
        else sales.repartition("store", "dept")
    return latest_within(spread)


def validation_reason(stores_known: str = "_store_known") -> F.Column:
    """First validation rule a sales record breaks, or null when it passes.

    Rules in order: the store is in the store master, the date is a Friday,
    the holiday flag is present.
    """
    return (
        F.when(~F.col(stores_known), F.lit("unknown_store"))
        .when(~is_friday("date"), F.lit("not_friday"))
        .when(F.col("is_holiday").isNull(), F.lit("missing_flag"))
    )


def with_validation(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Attach ``reason`` (null for valid records) to every sales record.

    The store master is reduced to its distinct store numbers and joined with
    a left join; Spark broadcasts it when its measured size is under the
    broadcast threshold and shuffles otherwise.
    """
    known = stores.select("store").distinct().withColumn("_store_known", F.lit(True))
    return (
        sales.join(known, "store", "left")
        .withColumn("_store_known", F.coalesce("_store_known", F.lit(False)))
        .withColumn("reason", validation_reason())
        .drop("_store_known")
    )


def valid_sales(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Records that pass every validation rule, with their six columns."""
    return with_validation(sales, stores).where(F.col("reason").isNull()).select(*SALES_COLUMNS)


def quarantined_sales(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Distinct records that break a rule, each with the first rule broken."""
    return (
        with_validation(sales.dropDuplicates(), stores)
        .where(F.col("reason").isNotNull())
        .select(*SALES_COLUMNS, "reason")
    )


def latest_valid_sales(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """The clean sales table: the latest valid record per key."""
    return latest_per_key(valid_sales(sales, stores))


def distinct_stores(stores: DataFrame) -> DataFrame:
    """Store master with repeated deliveries counted once.

    Rows that share a store number are copies, so deduplicating on the key
    shuffles only the key instead of every column.
    """
    return stores.dropDuplicates(["store"])


def distinct_store_features(features: DataFrame) -> DataFrame:
    """Indicator rows with repeated deliveries counted once (copies share
    (store, date))."""
    return features.dropDuplicates(["store", "date"])
