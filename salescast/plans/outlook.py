"""Jobs for planners: forecasts with a band, which method to trust, the forecast
to publish, recurring peaks, and what moves sales."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators import outlook as ops
from salescast.operators.current import current_series_rows
from salescast.operators.merge import merged_sales, model_table
from salescast.operators.reports import sales_in_year
from salescast.operators.series_models import update_models
from salescast.plans.ingest import UPSERT_CUTOFF
from salescast.plans.series import POSITIONED_CTE
from salescast.plans.sql_common import CURRENT_SALES_CTE, MERGED_SALES_CTE
from salescast.session import new_work_path
from salescast.sources import RetailTables
from salescast.sources.ingest import split_by_arrival
from salescast.sources.tables_io import write_table


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_series_rows(RetailTables.load(spark, data_dir).weekly_sales)


def seasonal_ar_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series' last twelve weeks from last year's amount and the fading
    yearly change, with a 95 % band."""
    return ops.seasonal_ar_forecast(_current(spark, data_dir))


def seasonal_ar_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model behind each series' forecast, and whether its errors look random."""
    return ops.seasonal_ar_summary(_current(spark, data_dir))


def seasonal_ar_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """On how many past weeks each series' yearly change depends."""
    return ops.seasonal_ar_order(_current(spark, data_dir))


def seasonal_regression_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series' last twelve weeks from last year's amount and what has changed
    since in holidays, weather, prices and unemployment."""
    t = RetailTables.load(spark, data_dir)
    return ops.seasonal_regression_forecast(model_table(merged_sales(t.weekly_sales, t.store_features, t.stores)))


def refresh_series_models(spark: SparkSession, data_dir: str, cutoff: datetime = UPSERT_CUTOFF) -> DataFrame:
    """Build the table of series models from the records received before ``cutoff``,
    then update it with all later ones."""
    folder = new_work_path(spark, "series_models")
    before, after = split_by_arrival(RetailTables.load(spark, data_dir).weekly_sales, cutoff)
    update_models(spark, folder, before, "before")
    return update_models(spark, folder, after, "after")


REFRESH_SERIES_MODELS_SQL = f"""
WITH {CURRENT_SALES_CTE},
good AS (SELECT store, dept, date, weekly_sales AS y FROM current_sales WHERE weekly_sales > 0),
changes AS (
  SELECT a.store, a.dept, a.date, a.y - b.y AS w
  FROM good a LEFT JOIN good b ON a.store = b.store AND a.dept = b.dept AND b.date = a.date - 364
),
links AS (
  SELECT a.*, CASE WHEN a.w IS NOT NULL THEN b.w END AS v
  FROM changes a LEFT JOIN changes b ON a.store = b.store AND a.dept = b.dept AND b.date = a.date - 7
),
slopes AS (SELECT store, dept, SUM(w * v) AS wv, SUM(w * w) AS ww, MAX(date) AS last_date FROM links GROUP BY store, dept),
fitted AS (SELECT *, CASE WHEN ww > 0 THEN COALESCE(wv, 0) / ww END AS phi FROM slopes)
SELECT store, dept, COUNT(*) AS n_weeks, any_value(last_date) AS last_date,
       MAX(CASE WHEN date = last_date THEN w END) AS last_change, COUNT(v) AS n_links, any_value(phi) AS phi,
       CASE WHEN COUNT(v) >= 2 THEN AVG(power(w - phi * v, 2)) END AS variance
FROM links JOIN fitted USING (store, dept) GROUP BY store, dept
"""


_HELD_OUT_CTE = f"""{POSITIONED_CTE},
long AS (SELECT *, n - 12 AS m FROM positioned WHERE n - 12 >= 53),
changes AS (
  SELECT a.store, a.dept, a.position, a.m, a.weekly_sales - b.weekly_sales AS w
  FROM long a JOIN long b ON a.store = b.store AND a.dept = b.dept AND b.position = a.position - 52
  WHERE a.position <= a.m
),
steps AS (
  SELECT *, COALESCE(LAG(w) OVER (PARTITION BY store, dept ORDER BY position), 0) AS v FROM changes
),
slopes AS (
  SELECT store, dept, CASE WHEN SUM(w * w) > 0 THEN SUM(w * v) / SUM(w * w) ELSE 0 END AS phi,
         MAX(CASE WHEN position = m THEN w END) AS last_change
  FROM steps GROUP BY store, dept
),
spreads AS (
  SELECT store, dept, AVG(power(w - phi * v, 2)) AS s2 FROM steps JOIN slopes USING (store, dept)
  GROUP BY store, dept
),
held_out AS (
  SELECT a.store, a.dept, a.date, a.weekly_sales, CAST(a.position - a.m AS INTEGER) AS step,
         phi, s2, b.weekly_sales AS last_year,
         b.weekly_sales + power(phi, a.position - a.m) * last_change AS forecast
  FROM long a JOIN long b ON a.store = b.store AND a.dept = b.dept AND b.position = a.position - 52
  JOIN slopes s ON s.store = a.store AND s.dept = a.dept
  JOIN spreads e ON e.store = a.store AND e.dept = a.dept
  WHERE a.position > a.m
)"""

SEASONAL_AR_FORECAST_SQL = f"""
WITH {_HELD_OUT_CTE},
banded AS (
  SELECT *, 1.959964 * sqrt(s2 * list_sum(list_transform(range(step), lambda k: power(phi, 2 * k)))) AS half
  FROM held_out
)
SELECT store, dept, date, step, phi, forecast, forecast - half AS lower, forecast + half AS upper FROM banded
"""


def forecast_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four forecasting methods on the same held-out weeks, ranked by error."""
    return ops.compare_methods(_current(spark, data_dir))


FORECAST_METHOD_COMPARISON_SQL = f"""
WITH {_HELD_OUT_CTE},
ends AS (
  SELECT store, dept, AVG(weekly_sales) AS series_mean,
         MAX(CASE WHEN position = m THEN weekly_sales END) AS naive
  FROM long WHERE position <= m GROUP BY store, dept
),
scored AS (
  SELECT store, dept, weekly_sales AS y, unnest([
    {{'method': 'series_mean', 'f': series_mean}}, {{'method': 'naive', 'f': naive}},
    {{'method': 'seasonal_naive', 'f': last_year}}, {{'method': 'seasonal_ar', 'f': forecast}}], recursive := true)
  FROM held_out JOIN ends USING (store, dept)
),
per_series AS (
  SELECT store, dept, method, sqrt(AVG(power(y - f, 2))) AS own FROM scored GROUP BY ALL
),
best AS (
  SELECT method, COUNT(*) FILTER (own <= least * (1 + 1e-9)) AS n_best
  FROM (SELECT *, MIN(own) OVER (PARTITION BY store, dept) AS least FROM per_series) GROUP BY method
),
total AS (
  SELECT method, COUNT(*) AS n_rows, sqrt(AVG(power(y - f, 2))) AS rmse, AVG(abs(y - f)) AS mae,
         AVG(abs(y - f) / y) AS mape
  FROM scored GROUP BY method
)
SELECT method, n_rows, rmse, mae, mape, n_best, CAST(rank() OVER (ORDER BY rmse) AS INTEGER) AS rank_by_rmse
FROM total JOIN best USING (method)
"""


def publish_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a forecast for every requested week and return the written table."""
    t = RetailTables.load(spark, data_dir)
    path = new_work_path(spark, "published_forecast")
    write_table(ops.publishable_forecast(t.forecast_weeks, current_series_rows(t.weekly_sales)), path)
    return spark.read.parquet(path)


PUBLISH_SALES_FORECAST_SQL = f"""
WITH {CURRENT_SALES_CTE},
good AS (SELECT * FROM current_sales WHERE weekly_sales > 0),
own AS (SELECT store, dept, AVG(weekly_sales) AS own_mean FROM good GROUP BY store, dept),
every AS (SELECT dept, AVG(weekly_sales) AS dept_mean FROM good GROUP BY dept)
SELECT w.store, w.dept, w.date, COALESCE(g.weekly_sales, own_mean, dept_mean) AS forecast,
       CASE WHEN g.weekly_sales IS NOT NULL THEN 'same_week' WHEN own_mean IS NOT NULL THEN 'own_mean'
            WHEN dept_mean IS NOT NULL THEN 'dept_mean' ELSE 'none' END AS method
FROM forecast_weeks w
LEFT JOIN good g ON g.store = w.store AND g.dept = w.dept AND g.date = w.date - 364
LEFT JOIN own ON own.store = w.store AND own.dept = w.dept
LEFT JOIN every ON every.dept = w.dept
"""


def publish_best_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a forecast for every requested week, by the method that forecast its series
    best over the past year, and return the written table."""
    t = RetailTables.load(spark, data_dir)
    path = new_work_path(spark, "best_forecast")
    write_table(ops.best_forecast(t.forecast_weeks, current_series_rows(t.weekly_sales)), path)
    return spark.read.parquet(path)


PUBLISH_BEST_FORECAST_SQL = f"""
WITH {POSITIONED_CTE},
folds AS (
  SELECT p.store, p.dept, p.date, p.position, p.weekly_sales AS y, fold, p.n - 12 * fold AS m
  FROM positioned p, range(5) t(fold) WHERE p.n >= 101
),
known AS (SELECT * FROM folds WHERE position <= m),
changes AS (
  SELECT a.store, a.dept, a.fold, a.position, a.m, a.y - b.y AS w
  FROM known a JOIN known b ON a.store = b.store AND a.dept = b.dept AND a.fold = b.fold AND b.position = a.position - 52
),
steps AS (SELECT *, COALESCE(LAG(w) OVER (PARTITION BY store, dept, fold ORDER BY position), 0) AS v FROM changes),
slopes AS (
  SELECT store, dept, fold, CASE WHEN SUM(w * w) > 0 THEN SUM(w * v) / SUM(w * w) ELSE 0 END AS phi,
         MAX(CASE WHEN position = m THEN w END) AS last_change
  FROM steps GROUP BY ALL
),
ends AS (
  SELECT store, dept, fold, m, AVG(y) AS series_mean, MAX(CASE WHEN position = m THEN y END) AS naive FROM known GROUP BY ALL
),
factors AS (
  SELECT fold, week(date) AS week, AVG(y / series_mean) AS factor FROM known JOIN ends USING (store, dept, fold) GROUP BY ALL
),
requests AS (SELECT *, row_number() OVER (PARTITION BY store, dept ORDER BY date) AS step FROM forecast_weeks),
targets AS (
  SELECT store, dept, fold, date, position - m AS step, y FROM folds WHERE position > m AND position <= m + 12
  UNION ALL SELECT store, dept, 0, date, step, NULL FROM requests WHERE step <= 52
),
tried AS (
  SELECT t.*, unnest([
    {{'rank': 1, 'method': 'series_mean', 'f': series_mean}}, {{'rank': 2, 'method': 'naive', 'f': naive}},
    {{'rank': 3, 'method': 'seasonal_naive', 'f': k.y}}, {{'rank': 4, 'method': 'seasonal_ar', 'f': k.y + power(phi, step) * last_change}},
    {{'rank': 5, 'method': 'shared_season', 'f': series_mean * COALESCE(factor, 1)}}], recursive := true)
  FROM targets t JOIN ends e USING (store, dept, fold) JOIN slopes USING (store, dept, fold)
  JOIN known k ON k.store = t.store AND k.dept = t.dept AND k.fold = t.fold AND k.position = e.m + step - 52
  LEFT JOIN factors ON factors.fold = t.fold AND factors.week = week(t.date)
),
errors AS (SELECT store, dept, rank, method, sqrt(AVG(power(y - f, 2))) AS rmse FROM tried WHERE fold > 0 GROUP BY ALL),
winners AS (
  SELECT store, dept, arg_min(method, rank) AS method, arg_min(rmse, rank) AS rmse
  FROM (SELECT *, MIN(rmse) OVER (PARTITION BY store, dept) AS least FROM errors) WHERE rmse <= least * (1 + 1e-9)
  GROUP BY store, dept
),
best AS (SELECT store, dept, date, f, method, rmse FROM tried JOIN winners USING (store, dept, method) WHERE fold = 0),
plain AS ({PUBLISH_SALES_FORECAST_SQL})
SELECT p.store, p.dept, p.date, CASE WHEN b.method IS NULL THEN p.forecast ELSE f END AS forecast,
       COALESCE(b.method, p.method) AS method, rmse AS backtest_rmse
FROM plain p LEFT JOIN best b ON p.store = b.store AND p.dept = b.dept AND p.date = b.date
"""


def seasonal_peaks_or_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlying weeks of every series: do they recur each year or not?"""
    return ops.peaks_or_anomalies(_current(spark, data_dir))


SEASONAL_PEAKS_OR_ANOMALIES_SQL = f"""
WITH {CURRENT_SALES_CTE},
good AS (SELECT store, dept, date, weekly_sales AS y FROM current_sales WHERE weekly_sales IS NOT NULL),
quartiles AS (
  SELECT store, dept, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3 FROM good GROUP BY store, dept
),
sided AS (
  SELECT good.*, week(date) AS w, isoyear(date) AS iso_year,
         CASE WHEN y > q3 + 1.5 * (q3 - q1) THEN 'high' WHEN y < q1 - 1.5 * (q3 - q1) THEN 'low' END AS side
  FROM good JOIN quartiles USING (store, dept)
)
SELECT a.store, a.dept, a.date, any_value(a.y) AS weekly_sales, any_value(a.side) AS side,
       CASE WHEN COUNT(*) FILTER (b.side = a.side) > 0 THEN 'seasonal'
            WHEN COUNT(b.store) > 0 THEN 'anomaly' ELSE 'unconfirmed' END AS verdict
FROM sided a LEFT JOIN sided b
  ON a.store = b.store AND a.dept = b.dept AND a.w = b.w AND a.iso_year <> b.iso_year
WHERE a.side IS NOT NULL
GROUP BY a.store, a.dept, a.date
"""


def series_year_detail(spark: SparkSession, data_dir: str, store: int = 1, dept: int = 1,
                       year: int = 2016) -> DataFrame:
    """One department of one store through one year, with its indicators. The
    choice is made before the joins, in the scan of the feed."""
    t = RetailTables.load(spark, data_dir)
    chosen = t.weekly_sales.where((F.col("store") == store) & (F.col("dept") == dept))
    return merged_sales(sales_in_year(chosen, year), t.store_features, t.stores)


SERIES_YEAR_DETAIL_SQL = f"""
WITH {MERGED_SALES_CTE}
SELECT * FROM merged_sales WHERE store = 1 AND dept = 1 AND year(date) = 2016
"""


def yearly_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How holidays, temperature, fuel, prices and unemployment move sales."""
    t = RetailTables.load(spark, data_dir)
    return ops.change_drivers(model_table(merged_sales(t.weekly_sales, t.store_features, t.stores)))
