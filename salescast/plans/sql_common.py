"""SQL fragments shared by the reference queries (DuckDB dialect)."""

# Current rows: the latest record per (store, dept, date); at one instant the
# greatest amount wins, nulls lowest.
CURRENT_SALES_CTE = """
current_sales AS (
  SELECT store, dept, date, weekly_sales, is_holiday, received_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY store, dept, date
      ORDER BY received_at DESC, weekly_sales DESC NULLS LAST, is_holiday DESC NULLS LAST
    ) AS rn
    FROM weekly_sales
  ) WHERE rn = 1
)"""

# Merged rows: current rows with indicators and store facts (left joins).
MERGED_SALES_CTE = CURRENT_SALES_CTE + """,
features_once AS (SELECT DISTINCT * FROM store_features),
stores_once AS (SELECT DISTINCT * FROM stores),
merged_sales AS (
  SELECT c.store, c.dept, c.date, c.weekly_sales, c.is_holiday,
         f.temperature, f.fuel_price, f.cpi, f.unemployment, s.type, s.size
  FROM current_sales c
  LEFT JOIN features_once f
    ON c.store = f.store AND c.date = f.date AND c.is_holiday = f.is_holiday
  LEFT JOIN stores_once s ON c.store = s.store
)"""

# Exact money sums: decimal, then double.
MONEY_SUM = "CAST(SUM(CAST({x} AS DECIMAL(18,2))) AS DOUBLE)"
MONEY_SUM_OR_ZERO = "COALESCE(CAST(SUM(CAST({x} AS DECIMAL(18,2))) AS DOUBLE), 0.0)"
MONEY_MEAN = "(CAST(SUM(CAST({x} AS DECIMAL(18,2))) AS DOUBLE) / COUNT({x}))"


def money_sum(x: str) -> str:
    return MONEY_SUM.format(x=x)


def money_sum_or_zero(x: str) -> str:
    return MONEY_SUM_OR_ZERO.format(x=x)


def money_mean(x: str) -> str:
    return MONEY_MEAN.format(x=x)
