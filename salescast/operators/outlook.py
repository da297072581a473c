"""Forecasts in closed form, their comparison, and what moves sales.

All steps are built-in expressions. What is computed per series runs in windows
over (store, dept), so it shares the shuffle of the current rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from salescast.functions import exact_mean, iso_week
from salescast.operators.series import SEASON, SERIES, Z95, positive_rows, with_positions
from salescast.session import new_work_path

DAYS_BACK = 7 * SEASON
DRIVERS = ["is_holiday", "temperature", "fuel_price", "cpi", "unemployment"]
REGRESSORS = [*DRIVERS, "year", "week"]
#: A regressor with no greater share of its squares left by those before it is left out.
EXPLAINED = 1e-9


def _whole(*keys: str) -> WindowSpec:
    return Window.partitionBy(*SERIES, *keys)


def _up_to_row(*order: str) -> WindowSpec:
    return _whole().orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _yearly_changes(current: DataFrame, horizon: int) -> DataFrame:
    """The rows of series with over a season before their last ``horizon`` rows."""
    rows = with_positions(positive_rows(current)).withColumn("m", F.col("n") - horizon)
    return _with_changes(rows.where(F.col("m") > SEASON), "date").withColumn("phi", _slope(_whole()))


def _with_changes(rows: DataFrame, *order: str) -> DataFrame:
    """Yearly changes up to the last known row ``m`` of every series.

    Up to there, ``_change`` is the difference to the amount a season earlier and
    ``_before`` that of the row before, 0 for the first. ``order`` is that of ``position``;
    windows that name the same columns share one sort.
    """
    y, change, in_order = F.col("weekly_sales"), F.col("_change"), _whole().orderBy(*order)
    rows = rows.withColumn("seasonal_naive", F.lag(y, SEASON).over(in_order))
    rows = rows.withColumn("_change", F.when(F.col("position") <= F.col("m"), y - F.col("seasonal_naive")))
    return rows.withColumn("_before", F.when(change.isNotNull(), F.coalesce(F.lag(change).over(in_order), F.lit(0.0))))


def _slope(over: WindowSpec) -> Column:
    """The slope of yearly changes on those a row before."""
    change = F.col("_change")
    square = F.sum(change * change).over(over)
    return F.when(square > 0, F.sum(change * F.col("_before")).over(over) / square).otherwise(0.0)


def _held_out(changes: DataFrame, at_end: Column, *order: str) -> DataFrame:
    """The rows after the first row ``at_end``, from the rows of ``_with_changes`` and ``phi``.

    Each is forecast by four methods from the rows up to ``m``, the last end before it. So a
    series can be tested from several ends without a copy of its rows for each.
    """
    y, earlier = F.col("weekly_sales"), _whole().orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    known = {"m": F.col("position"), "phi": F.col("phi"), "_last_change": F.col("_change"), "naive": y, "series_mean": F.col("series_mean")}
    rows = changes.withColumn("series_mean", F.avg(y).over(_up_to_row(*order))).withColumns(
        {name: F.last(F.when(at_end, value), ignorenulls=True).over(earlier) for name, value in known.items()})
    step = (F.col("position") - F.col("m")).cast("int")
    return rows.where("m IS NOT NULL").withColumn("step", step).withColumn(
        "seasonal_ar", F.col("seasonal_naive") + F.pow("phi", "step") * F.col("_last_change"))


def seasonal_ar_forecast(current: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast the last ``horizon`` rows of every series from the rest.

    The forecast is the amount a season earlier plus the last yearly change, which
    fades by ``phi`` each week: the slope of yearly changes on those a week before.
    The band holds 95 % if errors are normal. Series without over a season of
    earlier rows give none.
    """
    spread = F.expr("aggregate(sequence(0, step - 1), 0D, (sum, k) -> sum + pow(phi, 2 * k))")
    half = Z95 * F.sqrt(F.col("s2") * spread)
    changes = _yearly_changes(current, horizon).withColumn(
        "s2", F.avg(F.pow(F.col("_change") - F.col("phi") * F.col("_before"), 2)).over(_whole()))
    return _held_out(changes, F.col("position") == F.col("m"), "date").select(
        *SERIES, "date", "step", "phi", F.col("seasonal_ar").alias("forecast"),
        (F.col("seasonal_ar") - half).alias("lower"), (F.col("seasonal_ar") + half).alias("upper"))


def seasonal_regression_forecast(model: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast the last ``horizon`` rows of every series from last year's amounts and
    what has changed since.

    Least squares without intercept explains the yearly change of the amount by those of
    holiday, weather, prices, unemployment and calendar. One window for each regressor takes
    its part out of the later ones and the amount (Gram-Schmidt), so the fit needs one
    shuffle and no solver. A regressor that never changes, or that those before it
    explain, is left out. Rows that lack a regressor don't count, and series with too few
    rows for the fit give none.
    """
    whole, in_order, trained = _whole(), _whole().orderBy("position"), F.col("position") <= F.col("m")
    rows = model.dropna(subset=REGRESSORS).select(
        *SERIES, "date", "weekly_sales", *(F.col(c).cast("double").alias(c) for c in REGRESSORS))
    rows = with_positions(rows).withColumn("m", F.col("n") - horizon).where(F.col("m") > SEASON + len(REGRESSORS))
    rows = rows.withColumns({
        "last_year": F.lag("weekly_sales", SEASON).over(in_order),
        **{c: F.col(c) - F.lag(c, SEASON).over(in_order) for c in REGRESSORS}}).where(F.col("position") > SEASON)
    rows = rows.withColumns({
        "_left": F.when(trained, F.col("weekly_sales") - F.col("last_year")), "_fitted": F.lit(0.0),
        **{f"_all_{c}": F.sum(F.when(trained, F.col(c) * F.col(c))).over(whole) for c in REGRESSORS}})
    for i, c in enumerate(REGRESSORS):
        rest = [*REGRESSORS[i + 1:], "_left"]
        rows = rows.withColumns({f"_with_{x}": F.sum(F.when(trained, F.col(c) * F.col(x))).over(whole) for x in [c, *rest]})
        used = F.col(f"_with_{c}") > EXPLAINED * F.col(f"_all_{c}")
        part = {x: F.when(used, F.col(c) * F.col(f"_with_{x}") / F.col(f"_with_{c}")).otherwise(0.0) for x in rest}
        rows = rows.withColumns({"_fitted": F.col("_fitted") + part["_left"], **{x: F.col(x) - part[x] for x in rest}})
    half = Z95 * F.sqrt(F.avg(F.col("_left") * F.col("_left")).over(whole))
    forecast = F.col("last_year") + F.col("_fitted")
    return rows.withColumn("_half", half).where(~trained).select(
        *SERIES, "date", (F.col("position") - F.col("m")).cast("int").alias("step"), forecast.alias("forecast"),
        (forecast - F.col("_half")).alias("lower"), (forecast + F.col("_half")).alias("upper"))


def two_sided(z: str) -> str:
    """SQL for the chance that a standard normal value is farther from 0 than ``z``.

    The error function is summed up as a series of positive terms, so it is exact to
    rounding; beyond 6 deviations times the root of 2 nothing is left.
    """
    x = f"least(abs({z}) / sqrt(2D), 6D)"
    series = (f"aggregate(sequence(1, 120), named_struct('term', {x}, 'sum', {x}), (a, n) -> named_struct("
              f"'term', a.term * 2 * {x} * {x} / (2 * n + 1), 'sum', a.sum + a.term * 2 * {x} * {x} / (2 * n + 1)), a -> a.sum)")
    return f"if({z} IS NULL, NULL, greatest(0D, 1 - 2 / sqrt(pi()) * exp(-{x} * {x}) * {series}))"


def seasonal_ar_summary(current: DataFrame, horizon: int = 12) -> DataFrame:
    """The model behind ``seasonal_ar_forecast`` for every series, and tests of its errors.

    ``phi`` with its standard error and p-value, the variance of the errors, likelihood, AIC
    and BIC; Ljung-Box tells whether errors still follow each other, Jarque-Bera whether
    they are far from normal. What can't be computed, as without any error, is null.
    """
    rows = _yearly_changes(current, horizon).where("_change IS NOT NULL").withColumn(
        "_error", F.col("_change") - F.col("phi") * F.col("_before"))
    rows = rows.withColumn("_c", F.col("_error") - F.avg("_error").over(_whole()))
    rows = rows.withColumn("_follows", F.col("_c") * F.lag("_c").over(_whole().orderBy("date")))
    moments = rows.groupBy(*SERIES).agg(
        F.count("*").cast("int").alias("n_obs"), F.first("phi").alias("phi"), F.avg(F.col("_error") * F.col("_error")).alias("variance"),
        F.coalesce(F.sum("_follows"), F.lit(0.0)).alias("follows"), F.sum(F.expr("_c * _c")).alias("squares"),
        *(F.avg(F.pow("_c", k)).alias(f"m{k}") for k in (2, 3, 4)))
    steps = [
        {"std_error": "sqrt(greatest(1 - phi * phi, 0D) / n_obs)", "log_likelihood": "-n_obs / 2D * (ln(2 * pi() * nullif(variance, 0D)) + 1)",
         "ljung_box": "n_obs * (n_obs + 2D) / nullif(n_obs - 1, 0) * pow(follows / nullif(squares, 0D), 2)",
         "jarque_bera": "n_obs / 6D * (pow(m3 / pow(nullif(m2, 0D), 1.5D), 2) + pow(m4 / pow(nullif(m2, 0D), 2) - 3, 2) / 4)"},
        {"p_value": f"round({two_sided('phi / nullif(std_error, 0D)')}, 6)", "aic": "4 - 2 * log_likelihood",
         "bic": "2 * ln(n_obs) - 2 * log_likelihood", "ljung_box_p": f"round({two_sided('sqrt(ljung_box)')}, 6)",
         "jarque_bera_p": "round(exp(-jarque_bera / 2), 6)"},
    ]
    for step in steps:
        moments = moments.withColumns({name: F.expr(what) for name, what in step.items()})
    return moments.select(*SERIES, "n_obs", "phi", "std_error", "p_value", "variance", "log_likelihood", "aic", "bic",
                          "ljung_box", "ljung_box_p", "jarque_bera", "jarque_bera_p")


def seasonal_ar_order(current: DataFrame, horizon: int = 12, most: int = 3) -> DataFrame:
    """On how many earlier rows the yearly change of each series depends, up to ``most``.

    Levinson-Durbin recursion takes the coefficients of each order from those of the one
    before and the autocovariances; the lowest AIC wins, of equal ones the smaller order.
    """
    rows, in_order = _yearly_changes(current, horizon).where("_change IS NOT NULL"), _whole().orderBy("date")
    lags = rows.select(*SERIES, "_change", *((F.col("_change") * F.lag("_change", k).over(in_order)).alias(f"_lag{k}") for k in range(1, most + 1)))
    found = lags.groupBy(*SERIES).agg(
        F.count("*").cast("int").alias("n_obs"), F.avg(F.col("_change") * F.col("_change")).alias("g0"),
        *((F.coalesce(F.sum(f"_lag{k}"), F.lit(0.0)) / F.count("*")).alias(f"g{k}") for k in range(1, most + 1)))
    found = found.withColumn("v0", F.col("g0"))
    for p in range(1, most + 1):
        earlier = "".join(f" - a{p - 1}_{j} * g{p - j}" for j in range(1, p))
        found = found.withColumn(f"a{p}_{p}", F.expr(f"(g{p}{earlier}) / nullif(v{p - 1}, 0D)")).withColumns(
            {f"v{p}": F.expr(f"v{p - 1} * (1 - a{p}_{p} * a{p}_{p})"),
             **{f"a{p}_{j}": F.expr(f"a{p - 1}_{j} - a{p}_{p} * a{p - 1}_{p - j}") for j in range(1, p)}})

    def order(p: int) -> str:
        coefficients = ", ".join(f"a{p}_{j} AS ar{j}" if j <= p else f"cast(null AS double) AS ar{j}" for j in range(1, most + 1))
        return f"struct(n_obs * ln(nullif(v{p}, 0D)) + {2 * p} AS aic, {p} AS ar_order, {coefficients}, v{p} AS variance)"

    every = ", ".join(map(order, range(most + 1)))
    best = F.expr(f"coalesce(array_min(filter(array({every}), x -> x.aic IS NOT NULL)), {order(0)})")
    return found.withColumn("best", best).select(
        *SERIES, "n_obs", "best.ar_order", *(f"best.ar{j}" for j in range(1, most + 1)), "best.variance", "best.aic")


METHODS = ["series_mean", "naive", "seasonal_naive", "seasonal_ar"]


def compare_methods(current: DataFrame, horizon: int = 12) -> DataFrame:
    """Errors of the four methods on the same holdout rows, ranked by RMSE.

    ``n_best`` counts the series that a method forecasts best, ties for each.
    Errors are first added up per series, so few rows are compared.
    """
    y = F.col("weekly_sales")

    def errors(method: str) -> Column:
        miss = F.abs(y - F.col(method))
        return F.struct(F.lit(method).alias("method"), F.sum(miss * miss).alias("squares"),
                        F.sum(miss).alias("misses"), F.sum(miss / y).alias("shares"))

    series = _held_out(_yearly_changes(current, horizon), F.col("position") == F.col("m"), "date").groupBy(*SERIES).agg(
        F.count("*").alias("rows"), F.array(*map(errors, METHODS)).alias("all"))
    # Squares within 2e-9 are errors within 1e-9.
    least = F.expr("array_min(transform(all, e -> e.squares)) * (1 + 2e-9D)")
    scored = series.withColumn("least", least).select("rows", "least", F.explode("all").alias("e"))
    total = scored.groupBy("e.method").agg(
        F.sum("rows").alias("n_rows"), F.sqrt(F.sum("e.squares") / F.sum("rows")).alias("rmse"),
        (F.sum("e.misses") / F.sum("rows")).alias("mae"), (F.sum("e.shares") / F.sum("rows")).alias("mape"),
        F.count(F.when(F.col("e.squares") <= F.col("least"), 1)).alias("n_best"))
    return total.withColumn("rank_by_rmse", F.rank().over(Window.orderBy("rmse")).cast("int"))


def publishable_forecast(weeks: DataFrame, current: DataFrame) -> DataFrame:
    """A forecast for every requested week, by the first method that has one.

    ``same_week`` is the series' amount 52 weeks earlier, ``own_mean`` its mean
    amount, ``dept_mean`` that of the department number in all stores; with none
    of them the forecast is null and the method ``none``.
    """
    rows = positive_rows(current)
    earlier = rows.select(*SERIES, F.date_add("date", DAYS_BACK).alias("date"), F.col("weekly_sales").alias("same_week"))
    own = rows.groupBy(*SERIES).agg(exact_mean("weekly_sales").alias("own_mean"))
    dept = rows.groupBy("dept").agg(exact_mean("weekly_sales").alias("dept_mean"))
    found = (weeks.select(*SERIES, "date").join(earlier, [*SERIES, "date"], "left")
             .join(own, SERIES, "left").join(dept, "dept", "left"))
    ways = ["same_week", "own_mean", "dept_mean"]
    method = F.coalesce(*(F.when(F.col(w).isNotNull(), F.lit(w)) for w in ways), F.lit("none"))
    return found.select(*SERIES, "date", F.coalesce(*ways).alias("forecast"), method.alias("method"))


def best_forecast(weeks: DataFrame, current: DataFrame, folds: int = 4, horizon: int = 12) -> DataFrame:
    """A forecast for every requested week, by the method that did best for its series.

    Each series is forecast ``folds`` times, from all rows but its last 1, 2, ... times
    ``horizon``, and the method with the least error over these rows wins; of equal ones,
    the simplest. ``shared_season`` is the mean of the series times the factor that all
    series show in that ISO week. Requests stand in the series as rows without an amount, so
    tests and forecasts are the same computation. Series too short for the tests, and requests
    over a season ahead, take the forecast of ``publishable_forecast``.

    All these steps read the current amounts, so they are found once and written. A row is
    held out of one test only, and what is known before it comes from running totals: a task
    sorts its rows once, not a copy of them for each test.
    """
    y, n, names, order = F.col("weekly_sales"), F.col("n"), [*METHODS, "shared_season"], ["asked", "date"]
    tested = n > SEASON + folds * horizon
    path = new_work_path(current.sparkSession, "positive-sales")
    positive_rows(current).select(*SERIES, "date", "weekly_sales").write.parquet(path)
    current = current.sparkSession.read.parquet(path)
    requests = publishable_forecast(weeks, current).withColumn("step", F.row_number().over(_whole().orderBy("date")))
    asked = weeks.select(*SERIES, "date", F.lit(None).cast("double").alias("weekly_sales"), F.lit(True).alias("asked"))
    rows = (positive_rows(current).withColumn("asked", F.lit(False)).unionByName(asked)
            .withColumn("position", F.row_number().over(_whole().orderBy(*order)))
            .withColumn("n", F.count(y).over(_whole()))
            .where(tested & (F.col("position") <= n + SEASON))
            .withColumn("week", iso_week("date")))
    # A row for each week number, at most 53, with the factor of each fold.
    trained = [F.when(F.col("position") <= n - horizon * fold, y) for fold in range(folds + 1)]
    shares = with_positions(positive_rows(current)).where(tested).select(
        iso_week("date").alias("week"), *((t / F.avg(t).over(_whole())).alias(f"_share{fold}") for fold, t in enumerate(trained)))
    factors = shares.groupBy("week").agg(F.array(*(F.avg(f"_share{fold}") for fold in range(folds + 1))).alias("factors"))
    changes = _with_changes(rows.withColumn("m", n), *order).withColumn("phi", _slope(_up_to_row(*order)))
    at_end = (n - F.col("position")).isin([horizon * fold for fold in range(folds + 1)])
    tried = (_held_out(changes, at_end, *order).withColumn("fold", ((n - F.col("m")) / horizon).cast("int"))
             .join(F.broadcast(factors), "week", "left")
             .withColumn("shared_season", F.col("series_mean") * F.coalesce(F.col("factors")[F.col("fold")], F.lit(1.0))))
    tried = tried.withColumn("_squares", F.array(*(F.sum(F.when(F.col("fold") > 0, F.pow(y - F.col(c), 2))).over(_whole()) for c in names)))
    # Squares within 2e-9 are errors within 1e-9.
    first = F.expr("cast(array_position(transform(_squares, s -> s <= array_min(_squares) * (1 + 2e-9D)), true) AS int)")
    best = tried.where("fold = 0").withColumn("_first", first).select(
        *SERIES, "step", F.element_at(F.array(*names), F.col("_first")).alias("_forecast"),
        F.element_at(F.array(*map(F.lit, names)), F.col("_first")).alias("_method"),
        F.sqrt(F.element_at("_squares", F.col("_first")) / (folds * horizon)).alias("backtest_rmse"))
    return requests.join(best, [*SERIES, "step"], "left").select(
        *SERIES, "date", F.when(F.col("_method").isNull(), F.col("forecast")).otherwise(F.col("_forecast")).alias("forecast"),
        F.coalesce("_method", "method").alias("method"), "backtest_rmse")


def peaks_or_anomalies(current: DataFrame) -> DataFrame:
    """Amounts outside the 1.5 IQR fences of their series, and whether they recur.

    One that lies outside on the same side in the same ISO week of another year is
    ``seasonal``; with other years that don't, it is an ``anomaly``; without any
    other year it is ``unconfirmed``.
    """
    y = F.col("weekly_sales")
    rows = current.where(y.isNotNull()).select(
        *SERIES, "date", "weekly_sales", iso_week("date").alias("week"), F.expr("extract(YEAROFWEEK FROM date)").alias("year"))
    rows = rows.withColumn("q", F.percentile(y, F.array(F.lit(0.25), F.lit(0.75))).over(_whole()))
    reach = 1.5 * (F.col("q")[1] - F.col("q")[0])
    rows = rows.withColumn("side", F.when(y > F.col("q")[1] + reach, "high").when(y < F.col("q")[0] - reach, "low"))
    week, same_year = _whole("week"), _whole("week", "year")

    def in_other_years(what: Column) -> Column:
        return F.count(what).over(week) - F.count(what).over(same_year)

    high, low = (in_other_years(F.when(F.col("side") == s, 1)) for s in ("high", "low"))
    rows = rows.withColumn("_alike", F.when(F.col("side") == "high", high).otherwise(low)).withColumn(
        "_others", in_other_years(F.lit(1)))
    verdict = F.when(F.col("_alike") > 0, "seasonal").when(F.col("_others") > 0, "anomaly").otherwise("unconfirmed")
    return rows.where("side IS NOT NULL").select(*SERIES, "date", "weekly_sales", "side", verdict.alias("verdict"))


def change_drivers(model: DataFrame) -> DataFrame:
    """How the yearly change of sales follows that of each driver.

    Each row is paired with that of the same series 52 weeks earlier, which takes
    out the level and season of the series. Least squares over all pairs explains
    the log ratio of their amounts by the differences of the drivers. Spark computes
    the covariances; what is solved on the driver has one row per term. With too few
    pairs, or drivers that move together exactly, coefficients are null.
    """
    a_year_back = _whole().orderBy(F.unix_date("date")).rangeBetween(-DAYS_BACK, -DAYS_BACK)
    rows = model.dropna(subset=DRIVERS).select(*SERIES, "date", F.ln("weekly_sales").alias("sales"),
                                               *(F.col(c).cast("double").alias(c) for c in DRIVERS))
    names = [*DRIVERS, "sales"]
    pairs = rows.select(*((F.col(c) - F.max(c).over(a_year_back)).alias(c) for c in names)).where("sales IS NOT NULL")
    upper = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    n, *values = pairs.agg(F.count("*"), *(F.avg(c) for c in names), *(F.covar_pop(a, b) for a, b in upper)).first()
    terms = [(t, None, None, None, n) for t in ["intercept", *DRIVERS]]
    if n > len(terms):
        mean = np.array(values[:len(names)])
        spread = np.zeros((len(names), len(names)))
        for (a, b), value in zip(upper, values[len(names):]):
            spread[names.index(a), names.index(b)] = spread[names.index(b), names.index(a)] = value
        scale = np.sqrt(np.diag(spread)[:-1])
        alike = spread[:-1, :-1] / np.where(scale > 0, np.outer(scale, scale), 1)
        if scale.min() > 0 and np.linalg.matrix_rank(alike, tol=1e-9) == len(DRIVERS):
            inverse = np.linalg.inv(alike) / np.outer(scale, scale)
            slopes = inverse @ spread[:-1, -1]
            left = max(spread[-1, -1] - slopes @ spread[:-1, -1], 0.0) * n / (n - len(terms))
            found = [mean[-1] - slopes @ mean[:-1], *slopes]
            errors = np.sqrt(left / n * np.array([1 + mean[:-1] @ inverse @ mean[:-1], *np.diag(inverse)]))
            terms = [(t[0], float(c), float(e), float(c / e) if e else None, n) for t, c, e in zip(terms, found, errors)]
    return model.sparkSession.createDataFrame(
        terms, "term string, coefficient double, std_error double, t_value double, n_pairs long")
