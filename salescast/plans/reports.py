"""Sales reports: yearly, per store, type and department, weekly profile,
holiday effect and sales per indicator value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.operators import reports as ops
from salescast.operators.current import current_sales, current_series_rows
from salescast.operators.merge import merged_sales
from salescast.plans.sql_common import (
    CURRENT_SALES_CTE,
    MERGED_SALES_CTE,
    money_mean,
    money_sum_or_zero,
)
from salescast.sources import RetailTables


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_sales(RetailTables.load(spark, data_dir).weekly_sales)


def _series_current(spark: SparkSession, data_dir: str) -> DataFrame:
    # Partitioned by (store, dept): a later aggregation per series needs no
    # further shuffle.
    return current_series_rows(RetailTables.load(spark, data_dir).weekly_sales)


def _merged(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RetailTables.load(spark, data_dir)
    return merged_sales(t.weekly_sales, t.store_features, t.stores)


def store_yearly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """What did each store sell each calendar year (millions), and what type
    is it? The flagship report."""
    t = RetailTables.load(spark, data_dir)
    return ops.store_yearly_sales(current_sales(t.weekly_sales), t.stores)


STORE_YEARLY_SALES_SQL = f"""
WITH {CURRENT_SALES_CTE},
stores_once AS (SELECT DISTINCT store, type FROM stores),
totals AS (
  SELECT CAST(year(date) AS INTEGER) AS year, store,
         {money_sum_or_zero('weekly_sales')} AS total
  FROM current_sales GROUP BY 1, 2
)
SELECT t.year, t.store, s.type, t.total / 1000000.0 AS sales_millions
FROM totals t LEFT JOIN stores_once s ON t.store = s.store
"""


def yearly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per calendar year, in millions."""
    return ops.yearly_sales(_current(spark, data_dir))


YEARLY_SALES_SQL = f"""
WITH {CURRENT_SALES_CTE}
SELECT CAST(year(date) AS INTEGER) AS year,
       {money_sum_or_zero('weekly_sales')} / 1000000.0 AS sales_millions
FROM current_sales GROUP BY 1
"""


def type_yearly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per store type and year, with the number of stores."""
    t = RetailTables.load(spark, data_dir)
    return ops.type_yearly_sales(current_sales(t.weekly_sales), t.stores)


TYPE_YEARLY_SALES_SQL = f"""
WITH {CURRENT_SALES_CTE},
stores_once AS (SELECT DISTINCT store, type FROM stores)
SELECT s.type, CAST(year(c.date) AS INTEGER) AS year,
       {money_sum_or_zero('c.weekly_sales')} / 1000000.0 AS sales_millions,
       COUNT(DISTINCT c.store) AS n_stores
FROM current_sales c LEFT JOIN stores_once s ON c.store = s.store
GROUP BY 1, 2
"""


def dept_yearly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per department number and year across stores."""
    return ops.dept_yearly_sales(_current(spark, data_dir))


DEPT_YEARLY_SALES_SQL = f"""
WITH {CURRENT_SALES_CTE}
SELECT dept, CAST(year(date) AS INTEGER) AS year,
       {money_sum_or_zero('weekly_sales')} AS total_sales,
       COUNT(DISTINCT store) AS n_stores
FROM current_sales GROUP BY 1, 2
"""


def store_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores ranked by total sales within each year."""
    return ops.store_rank_by_year(_current(spark, data_dir))


STORE_RANK_BY_YEAR_SQL = f"""
WITH {CURRENT_SALES_CTE},
totals AS (
  SELECT CAST(year(date) AS INTEGER) AS year, store,
         {money_sum_or_zero('weekly_sales')} AS total_sales
  FROM current_sales GROUP BY 1, 2
)
SELECT year, store, total_sales,
       CAST(rank() OVER (PARTITION BY year ORDER BY total_sales DESC) AS INTEGER) AS sales_rank
FROM totals
"""


def dept_share_of_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's share of its store's yearly sales."""
    return ops.dept_share_of_store(_current(spark, data_dir))


DEPT_SHARE_OF_STORE_SQL = f"""
WITH {CURRENT_SALES_CTE},
d AS (
  SELECT store, CAST(year(date) AS INTEGER) AS year, dept,
         SUM(CAST(weekly_sales AS DECIMAL(18,2))) AS dsum
  FROM current_sales GROUP BY 1, 2, 3
),
s AS (
  SELECT store, year, dept,
         COALESCE(CAST(dsum AS DOUBLE), 0.0) AS dept_sales,
         COALESCE(CAST(SUM(dsum) OVER (PARTITION BY store, year) AS DOUBLE), 0.0) AS store_sales
  FROM d
)
SELECT store, year, dept, dept_sales, store_sales,
       CASE WHEN store_sales = 0 THEN NULL ELSE dept_sales / store_sales END AS share
FROM s
"""


def year_over_year_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change in each store's total sales."""
    return ops.year_over_year_store_growth(_current(spark, data_dir))


YEAR_OVER_YEAR_STORE_GROWTH_SQL = f"""
WITH {CURRENT_SALES_CTE},
totals AS (
  SELECT store, CAST(year(date) AS INTEGER) AS year,
         {money_sum_or_zero('weekly_sales')} AS total_sales
  FROM current_sales GROUP BY 1, 2
)
SELECT a.store, a.year, a.total_sales, b.total_sales AS prior_sales,
       CASE WHEN b.total_sales > 0 THEN a.total_sales / b.total_sales - 1 END AS growth
FROM totals a LEFT JOIN totals b ON a.store = b.store AND b.year = a.year - 1
"""


def holiday_lift_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean holiday-week over mean other-week sales per department."""
    return ops.holiday_lift_by_dept(_current(spark, data_dir))


HOLIDAY_LIFT_BY_DEPT_SQL = f"""
WITH {CURRENT_SALES_CTE},
m AS (
  SELECT dept,
         {money_mean('CASE WHEN is_holiday THEN weekly_sales END')} AS holiday_mean,
         {money_mean('CASE WHEN NOT is_holiday THEN weekly_sales END')} AS other_mean
  FROM current_sales
  WHERE is_holiday IS NOT NULL AND weekly_sales IS NOT NULL
  GROUP BY dept
)
SELECT dept, holiday_mean, other_mean,
       CASE WHEN other_mean <> 0 THEN holiday_mean / other_mean END AS lift
FROM m
"""


def top_departments_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-selling departments of each store over the history."""
    return ops.top_departments_per_store(_series_current(spark, data_dir))


TOP_DEPARTMENTS_PER_STORE_SQL = f"""
WITH {CURRENT_SALES_CTE},
totals AS (
  SELECT store, dept, {money_sum_or_zero('weekly_sales')} AS total_sales
  FROM current_sales GROUP BY 1, 2
),
ranked AS (
  SELECT store, dept, total_sales,
         CAST(row_number() OVER (PARTITION BY store ORDER BY total_sales DESC, dept ASC)
              AS INTEGER) AS rank_in_store
  FROM totals
)
SELECT store, rank_in_store, dept, total_sales FROM ranked WHERE rank_in_store <= 5
"""


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean weekly sales per calendar year and ISO week."""
    return ops.weekly_profile(_current(spark, data_dir))


WEEKLY_PROFILE_SQL = f"""
WITH {CURRENT_SALES_CTE}
SELECT CAST(year(date) AS INTEGER) AS year, CAST(weekofyear(date) AS INTEGER) AS week,
       {money_mean('weekly_sales')} AS mean_sales, COUNT(*) AS n_rows
FROM current_sales GROUP BY 1, 2
"""


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sales of holiday weeks versus other weeks, in thousands."""
    return ops.holiday_effect(_current(spark, data_dir))


HOLIDAY_EFFECT_SQL = f"""
WITH {CURRENT_SALES_CTE}
SELECT is_holiday, {money_mean('weekly_sales')} / 1000.0 AS mean_thousands, COUNT(*) AS n_rows
FROM current_sales WHERE is_holiday IS NOT NULL GROUP BY 1
"""


def _sales_by(column: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return ops.sales_by_value(_merged(spark, data_dir), column)

    job.__name__ = f"sales_by_{column}"
    job.__doc__ = f"Mean weekly sales per exact {column} value, without binning."
    return job


def _sales_by_sql(column: str) -> str:
    return f"""
WITH {MERGED_SALES_CTE}
SELECT {column}, {money_mean('weekly_sales')} AS mean_sales, COUNT(*) AS n_rows
FROM merged_sales WHERE {column} IS NOT NULL GROUP BY 1
"""


sales_by_fuel_price = _sales_by("fuel_price")
sales_by_cpi = _sales_by("cpi")
sales_by_unemployment = _sales_by("unemployment")
sales_by_temperature = _sales_by("temperature")

SALES_BY_FUEL_PRICE_SQL = _sales_by_sql("fuel_price")
SALES_BY_CPI_SQL = _sales_by_sql("cpi")
SALES_BY_UNEMPLOYMENT_SQL = _sales_by_sql("unemployment")
SALES_BY_TEMPERATURE_SQL = _sales_by_sql("temperature")


def mean_sales_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean positive weekly sales per date: the aggregate series."""
    return ops.mean_sales_by_date(_current(spark, data_dir))


MEAN_SALES_BY_DATE_SQL = f"""
WITH {CURRENT_SALES_CTE}
SELECT date, {money_mean('weekly_sales')} AS mean_sales, COUNT(*) AS n_series
FROM current_sales WHERE weekly_sales > 0 GROUP BY 1
"""


def store_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per store and week over all departments."""
    return ops.store_week_totals(_current(spark, data_dir))


STORE_WEEK_TOTALS_SQL = f"""
WITH {CURRENT_SALES_CTE}
SELECT store, date, {money_sum_or_zero('weekly_sales')} AS total_sales,
       COUNT(*) AS n_depts, bool_or(is_holiday) AS is_holiday
FROM current_sales GROUP BY 1, 2
"""


def store_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments each store reports, with their count."""
    return ops.store_departments(_series_current(spark, data_dir))


STORE_DEPARTMENTS_SQL = f"""
WITH {CURRENT_SALES_CTE}
SELECT store, COUNT(DISTINCT dept) AS n_depts,
       list_sort(list_distinct(list(dept))) AS depts, COUNT(*) AS n_rows
FROM current_sales GROUP BY 1
"""


def unknown_store_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores that report sales but are missing from the store master."""
    t = RetailTables.load(spark, data_dir)
    return ops.unknown_store_rows(current_sales(t.weekly_sales), t.stores)


UNKNOWN_STORE_ROWS_SQL = f"""
WITH {CURRENT_SALES_CTE}
SELECT store, COUNT(*) AS n_rows, COUNT(DISTINCT dept) AS n_depts,
       MIN(date) AS first_date, MAX(date) AS last_date,
       {money_sum_or_zero('weekly_sales')} AS total_sales
FROM current_sales WHERE store NOT IN (SELECT store FROM stores)
GROUP BY 1
"""


def nonpositive_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the zero, negative and missing amounts forecasting drops."""
    return ops.nonpositive_sales(_series_current(spark, data_dir))


NONPOSITIVE_SALES_SQL = f"""
WITH {CURRENT_SALES_CTE}
SELECT store, dept, COUNT(*) AS n_rows,
       COUNT(CASE WHEN weekly_sales < 0 THEN 1 END) AS n_negative,
       COUNT(CASE WHEN weekly_sales = 0 THEN 1 END) AS n_zero,
       COUNT(CASE WHEN weekly_sales IS NULL THEN 1 END) AS n_null,
       {money_sum_or_zero('CASE WHEN weekly_sales < 0 THEN weekly_sales END')} AS negative_total
FROM current_sales GROUP BY 1, 2
HAVING COUNT(CASE WHEN weekly_sales IS NULL OR weekly_sales <= 0 THEN 1 END) > 0
"""


def forecast_weeks_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each series to forecast: weeks requested and its sales history."""
    t = RetailTables.load(spark, data_dir)
    return ops.forecast_weeks_coverage(t.forecast_weeks, current_series_rows(t.weekly_sales))


FORECAST_WEEKS_COVERAGE_SQL = f"""
WITH {CURRENT_SALES_CTE},
r AS (SELECT store, dept, COUNT(*) AS n_weeks, MIN(date) AS first_week
      FROM forecast_weeks GROUP BY 1, 2),
h AS (SELECT store, dept, COUNT(*) AS n_history, MAX(date) AS last_history
      FROM current_sales WHERE weekly_sales > 0 GROUP BY 1, 2)
SELECT r.store, r.dept, r.n_weeks, r.first_week,
       COALESCE(h.n_history, 0) AS n_history, h.last_history,
       COALESCE(h.n_history, 0) = 0 AS cold_start
FROM r LEFT JOIN h ON r.store = h.store AND r.dept = h.dept
"""


def feature_join_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales rows that find no indicator row, with the reason."""
    t = RetailTables.load(spark, data_dir)
    return ops.feature_join_misses(current_sales(t.weekly_sales), t.store_features)


FEATURE_JOIN_MISSES_SQL = f"""
WITH {CURRENT_SALES_CTE},
f AS (SELECT DISTINCT store, date, is_holiday FROM store_features)
SELECT c.store, c.dept, c.date, c.is_holiday,
       CASE WHEN c.is_holiday IS NULL THEN 'missing_flag'
            WHEN f.store IS NULL THEN 'no_store_week'
            ELSE 'flag_differs' END AS reason
FROM current_sales c LEFT JOIN f ON c.store = f.store AND c.date = f.date
WHERE c.is_holiday IS NULL OR f.store IS NULL OR f.is_holiday <> c.is_holiday
"""
