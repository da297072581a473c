"""Readers for the retail tables.

Tables are read with their declared schema, never inferred, so a schema
drift in a delivery fails at read time instead of changing results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salescast.sources.schemas import TABLE_SCHEMAS


def _nullable(schema: StructType) -> StructType:
    # Parquet readers reject non-nullable fields only on write; reading with
    # nullable fields keeps the declared names and types while letting the
    # validation steps, not the reader, decide what a null means.
    return StructType([f.__class__(f.name, f.dataType, True) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str,
               fmt: str = "parquet") -> DataFrame:
    """Read one of the four retail tables from ``data_dir`` with its schema.

    ``data_dir`` holds ``<name>.parquet`` (file or folder) for each table.
    """
    schema = _nullable(TABLE_SCHEMAS[name])
    path = f"{data_dir.rstrip('/')}/{name}.{fmt}"
    return spark.read.schema(schema).format(fmt).load(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             null_value: str = "NA") -> DataFrame:
    """Read a headed CSV file, such as the original delivery format.

    With a schema the columns are parsed to it; without one the types are
    inferred. ``NA`` (by default) marks a missing value. Files whose records
    end in a bare carriage return are read as well.
    """
    reader = spark.read.option("header", True).option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(_nullable(schema))
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


SALES_CSV_SCHEMA = "Store long, Dept long, Date date, Weekly_Sales double, IsHoliday boolean"


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """The sales history from headed CSV files, with declared types: store, dept,
    date, weekly_sales and is_holiday."""
    rows = read_csv(spark, path, StructType.fromDDL(SALES_CSV_SCHEMA))
    return rows.toDF("store", "dept", "date", "weekly_sales", "is_holiday")


@dataclass(frozen=True)
class RetailTables:
    """The four inputs of one data folder, read lazily."""

    stores: DataFrame
    store_features: DataFrame
    weekly_sales: DataFrame
    forecast_weeks: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "RetailTables":
        return cls(**{name: read_table(spark, data_dir, name) for name in TABLE_SCHEMAS})
