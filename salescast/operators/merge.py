"""Joins of sales to store indicators and store facts, and the model table.

Both lookups are left joins, so no sales row is ever dropped: a sales row
whose holiday flag is null or differs from the indicator row, or whose
store-week has no indicator row, keeps null indicators; a store missing from
the master keeps a null type and size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.functions import calendar_year, encode_flag, iso_week, one_hot
from salescast.operators.current import (
    distinct_store_features,
    distinct_stores,
    latest_within,
)

INDICATORS = ["temperature", "fuel_price", "cpi", "unemployment"]
MERGED_COLUMNS = [
    "store", "dept", "date", "weekly_sales", "is_holiday",
    *INDICATORS, "type", "size",
]
STORE_TYPES = ["A", "B", "C"]
PREDICTORS = [
    "store", "dept", "is_holiday", "temperature", "fuel_price", "cpi",
    "unemployment", "size", "type_a", "type_b", "type_c", "year", "week",
]
MODEL_COLUMNS = ["date", "weekly_sales", *PREDICTORS]


def join_features(rows: DataFrame, features: DataFrame) -> DataFrame:
    """Left join to the indicator table on (store, date) with equal holiday
    flags, carrying the four indicators and not the markdowns.

    The flag is a join condition rather than a key, so rows partitioned by
    (store, date) - as the current sales rows of ``merged_sales`` are -
    join without another shuffle. A null or differing flag finds no row.
    """
    f = distinct_store_features(features).select(
        F.col("store").alias("_f_store"), F.col("date").alias("_f_date"),
        F.col("is_holiday").alias("_f_flag"), *INDICATORS)
    cond = ((rows["store"] == f["_f_store"]) & (rows["date"] == f["_f_date"])
            & F.coalesce(rows["is_holiday"] == f["_f_flag"], F.lit(False)))
    return rows.join(f, cond, "left").drop("_f_store", "_f_date", "_f_flag")


def join_stores(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Left join on store adding type and size."""
    return rows.join(distinct_stores(stores).select("store", "type", "size"), "store", "left")


def merge_sales(current: DataFrame, features: DataFrame, stores: DataFrame) -> DataFrame:
    """Merged rows: current sales rows with indicators and store facts."""
    return join_stores(join_features(current, features), stores).select(*MERGED_COLUMNS)


def merged_sales(sales: DataFrame, features: DataFrame, stores: DataFrame) -> DataFrame:
    """Merged rows built from the raw feed.

    The feed is hash-partitioned by (store, date): the latest-record
    aggregation on (store, dept, date) and the indicator join on
    (store, date) both use that partitioning, so the feed is shuffled once. It is
    also sorted once, as the aggregation leaves the rows in the order of the join.
    """
    current = latest_within(sales.repartition("store", "date"), ["store", "date", "dept"])
    return merge_sales(current, features, stores)


def encode_predictors(rows: DataFrame) -> DataFrame:
    """Turn merged columns into the 13 numeric predictors.

    is_holiday becomes 0/1, type becomes type_a/type_b/type_c (null when the
    type is unknown), and calendar year and ISO week are added. The ISO week
    is paired with the calendar year on purpose.
    """
    others = [c for c in rows.columns if c not in ("is_holiday", "type")]
    return rows.select(
        *others,
        encode_flag("is_holiday").alias("is_holiday"),
        *one_hot("type", STORE_TYPES, "type"),
        calendar_year("date").alias("year"),
        iso_week("date").alias("week"),
    )


def model_table(merged: DataFrame) -> DataFrame:
    """Model rows: merged rows with positive sales and encoded predictors.

    Rows with null predictors are kept; model fits drop them explicitly.
    """
    return encode_predictors(merged.where(F.col("weekly_sales") > 0)).select(*MODEL_COLUMNS)


def complete_model_rows(model: DataFrame) -> DataFrame:
    """Model rows whose 13 predictors are all present."""
    return model.dropna(subset=PREDICTORS)


def enrich_forecast_weeks(weeks: DataFrame, features: DataFrame, stores: DataFrame) -> DataFrame:
    """Attach indicators, store facts and calendar fields to requested weeks."""
    joined = join_stores(join_features(weeks, features), stores)
    return encode_predictors(joined).select("date", *PREDICTORS)
