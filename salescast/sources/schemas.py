"""Declared schemas of the four inputs, in their delivered column order."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STORES_SCHEMA = StructType([
    StructField("store", LongType(), False),
    StructField("type", StringType(), False),
    StructField("size", LongType(), True),
])

STORE_FEATURES_SCHEMA = StructType([
    StructField("store", LongType(), False),
    StructField("date", DateType(), False),
    StructField("temperature", DoubleType(), True),
    StructField("fuel_price", DoubleType(), True),
    StructField("markdown1", DoubleType(), True),
    StructField("markdown2", DoubleType(), True),
    StructField("markdown3", DoubleType(), True),
    StructField("markdown4", DoubleType(), True),
    StructField("markdown5", DoubleType(), True),
    StructField("cpi", DoubleType(), True),
    StructField("unemployment", DoubleType(), True),
    StructField("is_holiday", BooleanType(), False),
])

SALES_SCHEMA = StructType([
    StructField("store", LongType(), False),
    StructField("dept", LongType(), False),
    StructField("date", DateType(), False),
    StructField("weekly_sales", DoubleType(), True),
    StructField("is_holiday", BooleanType(), True),
    StructField("received_at", TimestampType(), False),
])

FORECAST_WEEKS_SCHEMA = StructType([
    StructField("store", LongType(), False),
    StructField("dept", LongType(), False),
    StructField("date", DateType(), False),
    StructField("is_holiday", BooleanType(), False),
])

TABLE_SCHEMAS = {
    "stores": STORES_SCHEMA,
    "store_features": STORE_FEATURES_SCHEMA,
    "weekly_sales": SALES_SCHEMA,
    "forecast_weeks": FORECAST_WEEKS_SCHEMA,
}

MARKDOWN_COLUMNS = ["markdown1", "markdown2", "markdown3", "markdown4", "markdown5"]
