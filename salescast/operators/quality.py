"""Data-quality reports on the raw deliveries: repeated and restated keys,
late records, repeated indicator rows and missing markdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.functions import delay_days, delay_micros
from salescast.functions.columns import MICROS_PER_DAY
from salescast.operators.current import SALES_COLUMNS, SALES_KEY
from salescast.sources.schemas import MARKDOWN_COLUMNS

LATE_AFTER_DAYS = 7


def duplicate_sales_keys(sales: DataFrame) -> DataFrame:
    """Keys delivered more than once: record count, distinct records and
    the arrival span. Two aggregation levels replace a distinct count;
    grouping treats nulls as equal."""
    # Partitioned by key first, so both aggregation levels share one shuffle.
    per_record = sales.repartition(*SALES_KEY).groupBy(*SALES_COLUMNS).agg(
        F.count("*").alias("_c"))
    return (
        per_record.groupBy(*SALES_KEY)
        .agg(
            F.sum("_c").alias("n_records"),
            F.count("*").alias("n_distinct"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("n_records") > 1)
    )


def sales_corrections(sales: DataFrame) -> DataFrame:
    """First and final amount of every key restated at a later instant.

    Records are first reduced to one amount per (key, instant) - the
    greatest, nulls lowest - so the first and final versions are unique.
    """
    per_instant = sales.repartition(*SALES_KEY).groupBy(*SALES_KEY, "received_at").agg(
        F.max("weekly_sales").alias("_amount"))
    return (
        per_instant.groupBy(*SALES_KEY)
        .agg(
            F.min_by("_amount", "received_at").alias("first_sales"),
            F.max_by("_amount", "received_at").alias("final_sales"),
            F.count("*").alias("n_versions"),
        )
        .where(F.col("n_versions") >= 2)
        .select(*SALES_KEY, "first_sales", "final_sales",
                (F.col("final_sales") - F.col("first_sales")).alias("change"), "n_versions")
    )


def late_only(sales: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Distinct whole records received more than ``days`` days after 00:00 UTC
    of their week's date."""
    late = delay_micros("received_at", "date") > F.lit(days * MICROS_PER_DAY)
    return sales.where(late).dropDuplicates()


def late_records(sales: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """The records of ``late_only`` with their delay in whole days."""
    return late_only(sales, days).select(
        "store", "dept", "date", "received_at", "weekly_sales",
        delay_days("received_at", "date").alias("delay_days"))


def late_rows_by_week(sales: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per sales week, distinct late records and the largest delay in days."""
    return late_records(sales, days).groupBy("date").agg(
        F.count("*").alias("n_late"), F.max("delay_days").alias("max_delay_days"))


def feature_duplicates(features: DataFrame) -> DataFrame:
    """Store-weeks delivered more than once and whether the copies agree."""
    per_row = features.repartition("store", "date").groupBy(*features.columns).agg(
        F.count("*").alias("_c"))
    return (
        per_row.groupBy("store", "date")
        .agg(F.sum("_c").alias("n_rows"), F.count("*").alias("_distinct"))
        .where(F.col("n_rows") > 1)
        .select("store", "date", "n_rows", (F.col("_distinct") == 1).alias("identical"))
    )


def markdown_missing_share(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """How often each markdown is missing, overall and from its first
    reported value on.

    Rows are unpivoted to (column_name, date, is_null); the first reported
    date per column (one row per column) is joined back by column name.
    """
    columns = columns or MARKDOWN_COLUMNS
    rows = features.dropDuplicates(["store", "date"]).select(
        "date", *[F.col(c).isNull().alias(c) for c in columns])
    long_df = rows.unpivot(["date"], columns, "column_name", "is_null")
    first = long_df.groupBy("column_name").agg(
        F.min(F.when(~F.col("is_null"), F.col("date"))).alias("first_date"))
    after = F.col("first_date").isNotNull() & (F.col("date") >= F.col("first_date"))
    out = (
        long_df.join(F.broadcast(first), "column_name")
        .groupBy("column_name", "first_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count(F.when(F.col("is_null"), 1)).alias("n_null"),
            F.count(F.when(after, 1)).alias("_n_after"),
            F.count(F.when(after & F.col("is_null"), 1)).alias("_null_after"),
        )
    )
    return out.select(
        "column_name", "n_rows", "n_null",
        (F.col("n_null") / F.col("n_rows")).alias("null_share"),
        "first_date",
        F.when(F.col("_n_after") > 0, F.col("_null_after") / F.col("_n_after"))
        .alias("null_share_after"),
    )
