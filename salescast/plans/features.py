"""Feature jobs: random split, min-max scaling and the enriched forecast
request rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.operators.current import current_sales
from salescast.operators.features import min_max_scale as scale_rows
from salescast.operators.features import random_split as split_rows
from salescast.operators.merge import PREDICTORS, enrich_forecast_weeks, merged_sales, model_table
from salescast.plans.ingest import MODEL_ROWS_SQL_BODY
from salescast.plans.sql_common import CURRENT_SALES_CTE, MERGED_SALES_CTE
from salescast.sources import RetailTables


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table built from the raw inputs."""
    t = RetailTables.load(spark, data_dir)
    return model_table(merged_sales(t.weekly_sales, t.store_features, t.stores))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable 70/30 split of the positive-sales rows, by key hash."""
    rows = current_sales(RetailTables.load(spark, data_dir).weekly_sales)
    rows = rows.where("weekly_sales > 0").select("store", "dept", "date")
    return split_rows(rows)


RANDOM_SPLIT_SQL = f"""
WITH {CURRENT_SALES_CTE}
SELECT store, dept, date,
       CAST(('0x' || substr(md5(concat_ws('|', '42', CAST(store AS VARCHAR),
             CAST(dept AS VARCHAR), CAST(date AS VARCHAR))), 1, 8)) AS BIGINT) < 1288490189
         AS is_test
FROM current_sales WHERE weekly_sales > 0
"""


def min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 model predictors scaled to [0, 1] over all model rows."""
    rows = model_rows(spark, data_dir)
    return scale_rows(rows, PREDICTORS, ["store", "dept", "date"])


def _scaled_sql(c: str) -> str:
    lo, hi = f"MIN(CAST({c} AS DOUBLE)) OVER ()", f"MAX(CAST({c} AS DOUBLE)) OVER ()"
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN {hi} = {lo} THEN 0.0 "
            f"ELSE (CAST({c} AS DOUBLE) - {lo}) / ({hi} - {lo}) END AS s_{c}")


MIN_MAX_SCALE_SQL = f"""
WITH {MERGED_SALES_CTE},
model AS ({MODEL_ROWS_SQL_BODY})
SELECT store, dept, date, {', '.join(_scaled_sql(c) for c in PREDICTORS)}
FROM model
"""


def forecast_weeks_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested forecast weeks with their 13 predictors."""
    t = RetailTables.load(spark, data_dir)
    return enrich_forecast_weeks(t.forecast_weeks, t.store_features, t.stores)


FORECAST_WEEKS_ENRICHED_SQL = """
WITH features_once AS (SELECT DISTINCT * FROM store_features),
stores_once AS (SELECT DISTINCT * FROM stores)
SELECT w.date, w.store, w.dept, CAST(w.is_holiday AS INTEGER) AS is_holiday,
       f.temperature, f.fuel_price, f.cpi, f.unemployment, s.size,
       CASE WHEN s.type IS NULL THEN NULL WHEN s.type = 'A' THEN 1.0 ELSE 0.0 END AS type_a,
       CASE WHEN s.type IS NULL THEN NULL WHEN s.type = 'B' THEN 1.0 ELSE 0.0 END AS type_b,
       CASE WHEN s.type IS NULL THEN NULL WHEN s.type = 'C' THEN 1.0 ELSE 0.0 END AS type_c,
       CAST(year(w.date) AS INTEGER) AS year, CAST(weekofyear(w.date) AS INTEGER) AS week
FROM forecast_weeks w
LEFT JOIN features_once f
  ON w.store = f.store AND w.date = f.date AND w.is_holiday = f.is_holiday
LEFT JOIN stores_once s ON w.store = s.store
"""
