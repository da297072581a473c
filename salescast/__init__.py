"""salescast: weekly retail sales analytics and forecasting on Spark.

The library joins weekly store/department sales to store facts and weekly
economic indicators, profiles and aggregates the result, prepares model
features, tests every store/department series for seasonality and
stationarity, forecasts every series in parallel (naive, seasonal naive and
seasonal autoregression) and compares MLlib regressors.

Every public function takes and returns Spark DataFrames; nothing row-level
is collected to the driver.
"""

__version__ = "0.1.0"
