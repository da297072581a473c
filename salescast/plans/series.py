"""Per-series jobs: holdout split, trends, decompositions, gaps, rolling
means, year-ago comparison, naive forecasts and the lag-0 Dickey-Fuller
statistic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.functions import is_friday
from salescast.operators import series as ops
from salescast.operators.current import current_sales, current_series_rows
from salescast.operators.reports import mean_sales_by_date
from salescast.plans.sql_common import CURRENT_SALES_CTE, money_mean
from salescast.sources import RetailTables


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    # Partitioned by series, so the deduplication and every per-series
    # window share one shuffle.
    return current_series_rows(RetailTables.load(spark, data_dir).weekly_sales)


POSITIONED_CTE = CURRENT_SALES_CTE + """,
positioned AS (
  SELECT store, dept, date, weekly_sales,
         CAST(row_number() OVER (PARTITION BY store, dept ORDER BY date) AS INTEGER) AS position,
         CAST(COUNT(*) OVER (PARTITION BY store, dept) AS INTEGER) AS n
  FROM current_sales WHERE weekly_sales > 0
)"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last twelve weeks of every series flagged as holdout."""
    return ops.holdout_split(_current(spark, data_dir))


HOLDOUT_SPLIT_SQL = f"""
WITH {POSITIONED_CTE}
SELECT store, dept, date, weekly_sales, position > n - 12 AS is_holdout FROM positioned
"""


def centered_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred 52-week moving average of every series."""
    return ops.centered_trend(_current(spark, data_dir))


_TREND_EXPR = """CASE WHEN position > 26 AND position <= n - 26 THEN
  (SUM(weekly_sales) OVER (PARTITION BY store, dept ORDER BY position
                           ROWS BETWEEN 26 PRECEDING AND 26 FOLLOWING)
   - (LAG(weekly_sales, 26) OVER (PARTITION BY store, dept ORDER BY position)
      + LEAD(weekly_sales, 26) OVER (PARTITION BY store, dept ORDER BY position)) / 2) / 52
END"""

CENTERED_TREND_SQL = f"""
WITH {POSITIONED_CTE}
SELECT store, dept, date, position, weekly_sales, {_TREND_EXPR} AS trend FROM positioned
"""


def series_seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiplicative yearly decomposition of every series."""
    return ops.series_seasonal_decompose(_current(spark, data_dir))


SERIES_SEASONAL_DECOMPOSE_SQL = f"""
WITH {POSITIONED_CTE},
t AS (SELECT *, {_TREND_EXPR} AS trend FROM positioned WHERE n >= 104),
p AS (SELECT *, CAST((position - 1) % 52 AS INTEGER) AS phase FROM t),
a AS (SELECT store, dept, phase, AVG(weekly_sales / trend) AS a FROM p GROUP BY ALL),
m AS (SELECT store, dept, AVG(a) AS mean_a FROM a GROUP BY ALL)
SELECT p.store, p.dept, p.date, p.position, p.weekly_sales AS observed, p.trend,
       a.a / m.mean_a AS seasonal, p.weekly_sales / (p.trend * (a.a / m.mean_a)) AS residual
FROM p JOIN a USING (store, dept, phase) JOIN m USING (store, dept)
"""


def sales_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiplicative decomposition of mean positive sales per Friday."""
    current = current_sales(RetailTables.load(spark, data_dir).weekly_sales)
    by_date = mean_sales_by_date(current).where(is_friday("date"))
    return ops.aggregate_decompose(by_date)


SALES_DECOMPOSITION_SQL = f"""
WITH {CURRENT_SALES_CTE},
y AS (SELECT date, {money_mean('weekly_sales')} AS observed FROM current_sales
      WHERE weekly_sales > 0 AND dayofweek(date) = 5 GROUP BY date),
pos AS (SELECT date, observed, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS position,
               COUNT(*) OVER () AS n FROM y),
t AS (
  SELECT *, CASE WHEN position > 26 AND position <= n - 26 THEN
    (SUM(observed) OVER (ORDER BY position ROWS BETWEEN 26 PRECEDING AND 26 FOLLOWING)
     - (LAG(observed, 26) OVER (ORDER BY position)
        + LEAD(observed, 26) OVER (ORDER BY position)) / 2) / 52 END AS trend
  FROM pos WHERE n >= 104
),
p AS (SELECT *, (position - 1) % 52 AS phase FROM t),
a AS (SELECT phase, AVG(observed / trend) AS a FROM p GROUP BY phase),
m AS (SELECT AVG(a) AS mean_a FROM a)
SELECT p.date, p.position, p.observed, p.trend, a.a / m.mean_a AS seasonal,
       p.observed / (p.trend * (a.a / m.mean_a)) AS residual
FROM p JOIN a USING (phase) CROSS JOIN m
"""


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span and missing weeks of every series."""
    return ops.series_gaps(_current(spark, data_dir))


SERIES_GAPS_SQL = f"""
WITH {CURRENT_SALES_CTE},
r AS (
  SELECT store, dept, date,
         date_diff('day', LAG(date) OVER (PARTITION BY store, dept ORDER BY date), date) / 7
           AS step
  FROM current_sales WHERE weekly_sales > 0 AND dayofweek(date) = 5
)
SELECT store, dept, MIN(date) AS first_date, MAX(date) AS last_date, COUNT(*) AS n_rows,
       CAST(date_diff('day', MIN(date), MAX(date)) / 7 + 1 AS BIGINT) - COUNT(*) AS n_missing,
       COUNT(CASE WHEN step > 1 THEN 1 END) AS n_gaps
FROM r GROUP BY store, dept
"""


def rolling_four_week_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing four-calendar-week mean of every series."""
    return ops.rolling_mean(_current(spark, data_dir), 4)


ROLLING_FOUR_WEEK_MEAN_SQL = f"""
WITH {CURRENT_SALES_CTE}
SELECT store, dept, date, weekly_sales,
       CAST(COUNT(weekly_sales) OVER w AS INTEGER) AS n_window,
       CAST(SUM(CAST(weekly_sales AS DECIMAL(18,2))) OVER w AS DOUBLE)
         / COUNT(weekly_sales) OVER w AS mean_4w
FROM current_sales
WINDOW w AS (PARTITION BY store, dept ORDER BY date
             RANGE BETWEEN INTERVAL 21 DAYS PRECEDING AND CURRENT ROW)
"""


def same_week_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weekly amount beside the amount 52 weeks earlier."""
    return ops.same_week_last_year(_current(spark, data_dir))


SAME_WEEK_LAST_YEAR_SQL = f"""
WITH {CURRENT_SALES_CTE}
SELECT c.store, c.dept, c.date, c.weekly_sales, p.weekly_sales AS last_year_sales,
       c.weekly_sales - p.weekly_sales AS change
FROM current_sales c LEFT JOIN current_sales p
  ON c.store = p.store AND c.dept = p.dept AND p.date = c.date - INTERVAL 364 DAYS
"""


def naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-walk forecast of every series' last twelve weeks."""
    return ops.naive_forecast(_current(spark, data_dir))


NAIVE_FORECAST_SQL = f"""
WITH {POSITIONED_CTE},
d AS (
  SELECT *, n - 12 AS m,
         weekly_sales - LAG(weekly_sales) OVER (PARTITION BY store, dept ORDER BY position) AS d1
  FROM positioned
),
s AS (
  SELECT store, dept, AVG(CASE WHEN position BETWEEN 2 AND m THEN d1 * d1 END) AS s2,
         MAX(CASE WHEN position = m THEN weekly_sales END) AS f
  FROM d GROUP BY store, dept
)
SELECT d.store, d.dept, d.date, CAST(d.position - d.m AS INTEGER) AS step, s.f AS forecast,
       s.f - 1.959964 * sqrt(s.s2 * (d.position - d.m)) AS lower,
       s.f + 1.959964 * sqrt(s.s2 * (d.position - d.m)) AS upper
FROM d JOIN s USING (store, dept)
WHERE d.position > d.m AND d.m >= 2
"""


_SEASONAL_CTE = f"""{POSITIONED_CTE},
d AS (
  SELECT *, n - 12 AS m,
         LAG(weekly_sales, 52) OVER (PARTITION BY store, dept ORDER BY position) AS lag52
  FROM positioned
),
s AS (
  SELECT store, dept,
         AVG(CASE WHEN position > 52 AND position <= m
                  THEN (weekly_sales - lag52) * (weekly_sales - lag52) END) AS s2
  FROM d GROUP BY store, dept
),
f AS (
  SELECT d.*, s.s2, d.position > d.m AS is_holdout,
         CASE WHEN d.position > d.m THEN d.lag52 END AS forecast,
         1.959964 * sqrt(s.s2) AS half
  FROM d JOIN s USING (store, dept) WHERE d.m >= 53
)"""


def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal random-walk forecast of every series' last twelve weeks."""
    return ops.seasonal_naive_forecast(_current(spark, data_dir))


SEASONAL_NAIVE_FORECAST_SQL = f"""
WITH {_SEASONAL_CTE}
SELECT store, dept, date, CAST(position - m AS INTEGER) AS step, forecast,
       forecast - half AS lower, forecast + half AS upper
FROM f WHERE is_holdout
"""


def forecast_vs_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole history beside the seasonal random-walk forecast and band."""
    return ops.forecast_vs_observed(_current(spark, data_dir))


FORECAST_VS_OBSERVED_SQL = f"""
WITH {_SEASONAL_CTE}
SELECT store, dept, date, weekly_sales AS observed, is_holdout, forecast,
       CASE WHEN is_holdout THEN forecast - half END AS lower,
       CASE WHEN is_holdout THEN forecast + half END AS upper
FROM f
"""


def seasonal_naive_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series accuracy of the seasonal random-walk forecast."""
    return ops.seasonal_naive_accuracy(_current(spark, data_dir))


SEASONAL_NAIVE_ACCURACY_SQL = f"""
WITH {_SEASONAL_CTE}
SELECT store, dept, CAST(COUNT(*) AS INTEGER) AS n_points,
       sqrt(AVG((weekly_sales - forecast) * (weekly_sales - forecast))) AS rmse,
       AVG(abs(weekly_sales - forecast)) AS mae,
       AVG(abs(weekly_sales - forecast) / weekly_sales) AS mape,
       AVG(CASE WHEN abs(weekly_sales - forecast) <= half THEN 1.0 ELSE 0.0 END) AS coverage
FROM f WHERE is_holdout GROUP BY store, dept
"""


def dept_mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall error of predicting holdout weeks by the training mean."""
    return ops.mean_baseline_rmse(_current(spark, data_dir))


DEPT_MEAN_BASELINE_RMSE_SQL = f"""
WITH {POSITIONED_CTE},
d AS (SELECT *, n - 12 AS m FROM positioned WHERE n - 12 >= 1),
s AS (SELECT store, dept, AVG(CASE WHEN position <= m THEN weekly_sales END) AS mu
      FROM d GROUP BY ALL)
SELECT COUNT(*) AS n_rows, sqrt(AVG((weekly_sales - mu) * (weekly_sales - mu))) AS rmse,
       AVG(abs(weekly_sales - mu)) AS mae
FROM d JOIN s USING (store, dept) WHERE position > m
"""


def adf_lag0_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-form Dickey-Fuller statistic (no lagged differences)."""
    return ops.adf_lag0(_current(spark, data_dir))


ADF_LAG0_STATISTIC_SQL = f"""
WITH {POSITIONED_CTE},
p AS (
  SELECT store, dept, n,
         LAG(weekly_sales) OVER (PARTITION BY store, dept ORDER BY position) AS x,
         weekly_sales - LAG(weekly_sales) OVER (PARTITION BY store, dept ORDER BY position) AS dy
  FROM positioned
),
m AS (
  SELECT store, dept, ANY_VALUE(n) AS n, regr_sxx(dy, x) AS sxx, regr_sxy(dy, x) AS sxy,
         regr_syy(dy, x) AS syy
  FROM p WHERE x IS NOT NULL GROUP BY store, dept
)
SELECT store, dept, CAST(n - 1 AS INTEGER) AS n_obs,
       CASE WHEN sxx > 0 AND syy - sxy * sxy / sxx > 0 THEN
         (sxy / sxx) / sqrt((syy - sxy * sxy / sxx) / (n - 3) / sxx) END AS adf_stat
FROM m WHERE n >= 4
"""
