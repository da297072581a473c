"""Stationarity jobs over every store/department series.

The series are the model rows: current rows with a positive amount,
ordered by date, with gaps treated as adjacent weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators import forecasting as ops
from salescast.operators.current import current_series_rows
from salescast.sources import RetailTables


def _series_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = RetailTables.load(spark, data_dir).weekly_sales
    current = current_series_rows(sales, ops.series_partitions(sales))
    return current.where(F.col("weekly_sales") > 0)


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test of every series, lag chosen by AIC."""
    return ops.adf_by_series(_series_rows(spark, data_dir))


def stationarity_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stationary, non-stationary and untestable series.

    The model rows of the merged table are exactly the positive current
    rows (the joins are left joins), so the series are built from the sales
    feed directly.
    """
    return ops.stationarity_summary(adf_test(spark, data_dir))
