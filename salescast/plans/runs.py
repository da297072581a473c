"""Whole runs: the descriptive analysis and the forecasting study.

A run writes the current sales rows and the merged table once, below a
fresh folder in the shared checkpoint folder, and computes every report
from those written tables instead of re-deriving them from the raw feed for
each report. It returns a manifest with one row per written table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators import forecasting as fc
from salescast.operators import outlook, profile, quality, reports, series
from salescast.operators.current import current_series_rows
from salescast.operators.merge import merge_sales, model_table
from salescast.operators.reports import date_coverage
from salescast.plans.models import regressor_comparison
from salescast.session import new_work_path
from salescast.sources import RetailTables
from salescast.sources.tables_io import write_table


def _write_all(spark: SparkSession, base: str,
               jobs: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    manifest = []
    for name, build in jobs.items():
        path = f"{base}/{name}"
        write_table(build(), path)
        manifest.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(manifest, "table_name string, path string, n_rows long")


def sales_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inputs, merge, profile and write every descriptive and
    aggregate report table; returns the manifest of written tables."""
    t = RetailTables.load(spark, data_dir)
    base = new_work_path(spark, "sales_analysis")
    write_table(current_series_rows(t.weekly_sales), f"{base}/current_sales", ["date"])
    current = spark.read.parquet(f"{base}/current_sales")
    write_table(merge_sales(current, t.store_features, t.stores), f"{base}/merged_sales")
    merged = spark.read.parquet(f"{base}/merged_sales")
    # The description covers all columns of the box plots.
    counts = profile.counts_of(merged, profile.DESCRIBE_COLUMNS)
    inputs = {"stores": t.stores, "store_features": t.store_features,
              "weekly_sales": t.weekly_sales, "forecast_weeks": t.forecast_weeks}
    jobs: dict[str, Callable[[], DataFrame]] = {
        "table_shapes": lambda: profile.table_shapes(inputs),
        "column_profiles": lambda: profile.column_profiles(inputs),
        "date_coverage": lambda: date_coverage({k: inputs[k] for k in
                                                ("weekly_sales", "store_features",
                                                 "forecast_weeks")}),
        "describe_numeric": lambda: profile.describe_numeric(merged, counts=counts),
        "box_stats": lambda: profile.box_stats(merged, counts=counts),
        "iqr_outliers": lambda: profile.iqr_outliers(merged, counts=counts),
        "correlation_matrix": lambda: profile.correlation_matrix(merged),
        "sales_corrections": lambda: quality.sales_corrections(t.weekly_sales),
        "duplicate_sales_keys": lambda: quality.duplicate_sales_keys(t.weekly_sales),
        "late_arrivals": lambda: quality.late_records(t.weekly_sales),
        "feature_duplicates": lambda: quality.feature_duplicates(t.store_features),
        "markdown_missing_share": lambda: quality.markdown_missing_share(t.store_features),
        "feature_join_misses": lambda: reports.feature_join_misses(current, t.store_features),
        "unknown_store_rows": lambda: reports.unknown_store_rows(current, t.stores),
        "yearly_sales": lambda: reports.yearly_sales(current),
        "store_yearly_sales": lambda: reports.store_yearly_sales(current, t.stores),
        "type_yearly_sales": lambda: reports.type_yearly_sales(current, t.stores),
        "dept_yearly_sales": lambda: reports.dept_yearly_sales(current),
        "store_rank_by_year": lambda: reports.store_rank_by_year(current),
        "dept_share_of_store": lambda: reports.dept_share_of_store(current),
        "year_over_year_store_growth": lambda: reports.year_over_year_store_growth(current),
        "holiday_lift_by_dept": lambda: reports.holiday_lift_by_dept(current),
        "top_departments_per_store": lambda: reports.top_departments_per_store(current),
        "store_departments": lambda: reports.store_departments(current),
        "nonpositive_sales": lambda: reports.nonpositive_sales(current),
        "weekly_profile": lambda: reports.weekly_profile(current),
        "holiday_effect": lambda: reports.holiday_effect(current),
        "sales_by_fuel_price": lambda: reports.sales_by_value(merged, "fuel_price"),
        "sales_by_cpi": lambda: reports.sales_by_value(merged, "cpi"),
        "sales_by_unemployment": lambda: reports.sales_by_value(merged, "unemployment"),
        "sales_by_temperature": lambda: reports.sales_by_value(merged, "temperature"),
        "store_week_totals": lambda: reports.store_week_totals(current),
        "mean_sales_by_date": lambda: reports.mean_sales_by_date(current),
    }
    return _write_all(spark, base, jobs)


def sales_forecast_run(spark: SparkSession, data_dir: str,
                       tree_sizes: list[int] | None = None) -> DataFrame:
    """The forecasting study: model table, decomposition, stationarity
    tests, seasonal forecasts and their errors, and the regressor comparison;
    returns the manifest of written tables."""
    t = RetailTables.load(spark, data_dir)
    base = new_work_path(spark, "sales_forecast")
    n = fc.series_partitions(t.weekly_sales)
    write_table(current_series_rows(t.weekly_sales, n), f"{base}/current_sales")
    current = spark.read.parquet(f"{base}/current_sales")
    write_table(model_table(merge_sales(current, t.store_features, t.stores)),
                f"{base}/model_table")
    positive = current.where(F.col("weekly_sales") > 0)
    jobs: dict[str, Callable[[], DataFrame]] = {
        "sales_decomposition": lambda: series.aggregate_decompose(
            reports.mean_sales_by_date(current).where(F.dayofweek("date") == 6)),
        "adf_test": lambda: fc.adf_by_series(positive),
        "seasonal_ar_forecast": lambda: outlook.seasonal_ar_forecast(current),
        "forecast_method_comparison": lambda: outlook.compare_methods(current),
        "regressor_comparison": lambda: regressor_comparison(spark, data_dir, tree_sizes),
    }
    manifest = _write_all(spark, base, jobs)
    adf = spark.read.parquet(f"{base}/adf_test")
    write_table(fc.stationarity_summary(adf), f"{base}/stationarity_survey")
    extra = spark.createDataFrame(
        [("stationarity_survey", f"{base}/stationarity_survey",
          spark.read.parquet(f"{base}/stationarity_survey").count())],
        "table_name string, path string, n_rows long")
    return manifest.unionByName(extra)
