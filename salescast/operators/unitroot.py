"""Per-series numerical helpers for unit-root and seasonality tests.

These run inside grouped pandas functions on one series at a time (at most
one value per week of the history), so plain NumPy is enough.
"""

from __future__ import annotations

import math

import numpy as np

# MacKinnon (2010) response-surface coefficients of the Dickey-Fuller
# critical values for a regression with a constant and one series:
# value = b0 + b1/T + b2/T^2 + b3/T^3, for the 1%, 5% and 10% levels.
ADF_CRITICAL_COEFFICIENTS = {
    "1%": (-3.43035, -6.5393, -16.786, -79.433),
    "5%": (-2.86154, -2.8903, -4.234, -40.040),
    "10%": (-2.56677, -1.5384, -2.809, 0.0),
}

# MacKinnon (1994) approximation of the asymptotic p-value of the
# Dickey-Fuller statistic (constant, one series): p = Phi(poly(stat)) with
# the small-p polynomial at or below TAU_STAR and the large-p one above,
# 0 below TAU_MIN and 1 above TAU_MAX. Coefficients in ascending powers.
ADF_PVALUE_SMALL = (2.1659, 1.4412, 0.038269)
ADF_PVALUE_LARGE = (1.7339, 0.93202, -0.12745, -0.010368)
ADF_TAU_STAR, ADF_TAU_MIN, ADF_TAU_MAX = -1.61, -18.83, 2.74

# KPSS level-stationarity critical value at 5% (Kwiatkowski et al. 1992).
KPSS_CRITICAL_5PCT = 0.463

# Seasonal-strength threshold above which a seasonal difference is taken
# (Wang, Smith and Hyndman 2006).
SEASONAL_STRENGTH_THRESHOLD = 0.64


def normal_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def adf_critical_values(nobs: int) -> dict[str, float]:
    return {k: b0 + b1 / nobs + b2 / nobs ** 2 + b3 / nobs ** 3
            for k, (b0, b1, b2, b3) in ADF_CRITICAL_COEFFICIENTS.items()}


def adf_pvalue(stat: float) -> float:
    if stat > ADF_TAU_MAX:
        return 1.0
    if stat < ADF_TAU_MIN:
        return 0.0
    coef = ADF_PVALUE_SMALL if stat <= ADF_TAU_STAR else ADF_PVALUE_LARGE
    return normal_cdf(sum(c * stat ** i for i, c in enumerate(coef)))


def _ols(y: np.ndarray, x: np.ndarray):
    beta, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    ssr = float(resid @ resid)
    return beta, ssr, rank


def adf_test(y: np.ndarray, max_lag: int | None = None) -> dict:
    """Augmented Dickey-Fuller test with a constant, lag chosen by AIC.

    Every lag 0..max_lag is compared on the same rows (those the largest
    lag allows); the chosen lag is refitted on all rows it allows. Raises
    ValueError for a series that cannot be tested.
    """
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < 4:
        raise ValueError("too_short")
    if np.all(y == y[0]):
        raise ValueError("constant")
    if max_lag is None:
        max_lag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
    max_lag = min(max_lag, n // 2 - 2)
    if max_lag < 0:
        raise ValueError("too_short")
    dy = np.diff(y)

    def design(k: int, start: int):
        rows = np.arange(start, n - 1)
        cols = [y[rows], np.ones(len(rows))]
        cols += [dy[rows - j] for j in range(1, k + 1)]
        return dy[rows], np.column_stack(cols)

    # The candidate models are nested on one common sample, so one QR of
    # the largest design gives every model's residual sum of squares.
    best_k, best_aic = 0, math.inf
    target, x = design(max_lag, max_lag)
    nobs = len(target)
    q, r = np.linalg.qr(x)
    qty = q.T @ target
    total = float(target @ target)
    scale = np.abs(np.diag(r))
    tol = max(scale.max(), 1.0) * 1e-10 * x.shape[0]
    for k in range(max_lag + 1):
        p = 2 + k
        if nobs <= p or np.any(scale[:p] <= tol):
            continue
        ssr = total - float(qty[:p] @ qty[:p])
        if ssr <= 0:
            continue
        llf = -nobs / 2.0 * (math.log(2 * math.pi) + math.log(ssr / nobs) + 1)
        aic = -2 * llf + 2 * p
        if aic < best_aic:
            best_k, best_aic = k, aic
    target, x = design(best_k, best_k)
    nobs = len(target)
    if nobs <= x.shape[1]:
        raise ValueError("too_short")
    beta, ssr, rank = _ols(target, x)
    if rank < x.shape[1] or ssr <= 0:
        raise ValueError("singular")
    sigma2 = ssr / (nobs - x.shape[1])
    cov = sigma2 * np.linalg.inv(x.T @ x)
    stat = float(beta[0] / math.sqrt(cov[0, 0]))
    crit = adf_critical_values(nobs)
    return {
        "adf_stat": stat,
        "p_value": adf_pvalue(stat),
        "used_lag": best_k,
        "n_obs": nobs,
        "crit_1pct": crit["1%"],
        "crit_5pct": crit["5%"],
        "crit_10pct": crit["10%"],
        "aic": best_aic if math.isfinite(best_aic) else None,
    }


def kpss_stat(y: np.ndarray) -> float:
    """KPSS level-stationarity statistic with a Newey-West long-run
    variance (Bartlett weights, lags = trunc(4 (n/100)^(1/4)))."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    e = y - y.mean()
    s = np.cumsum(e)
    lags = int(4 * (n / 100.0) ** 0.25)
    lrv = float(e @ e) / n
    for k in range(1, min(lags, n - 1) + 1):
        w = 1.0 - k / (lags + 1.0)
        lrv += 2.0 * w * float(e[k:] @ e[:-k]) / n
    if lrv <= 0:
        return 0.0
    return float(s @ s) / (n * n * lrv)


def choose_d(y: np.ndarray, max_d: int = 2) -> int:
    """Number of first differences by repeated KPSS tests at 5%."""
    d = 0
    x = np.asarray(y, dtype=float)
    while d < max_d and len(x) > 8 and np.ptp(x) > 0 and kpss_stat(x) > KPSS_CRITICAL_5PCT:
        x = np.diff(x)
        d += 1
    return d


def seasonal_strength(y: np.ndarray, m: int) -> float:
    """Strength of seasonality 1 - Var(R) / Var(S + R) from a classical
    additive decomposition with a centred 2 x m moving average."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < 2 * m:
        return 0.0
    half = m // 2
    kernel = np.r_[0.5, np.ones(m - 1), 0.5] / m
    trend = np.full(n, np.nan)
    trend[half:n - half] = np.convolve(y, kernel, mode="valid")
    detr = y - trend
    phase = np.arange(n) % m
    seas = np.array([np.nanmean(detr[phase == k]) for k in range(m)])
    seas -= seas.mean()
    s = seas[phase]
    r = detr - s
    ok = ~np.isnan(r)
    denom = np.var(s[ok] + r[ok])
    if denom <= 0:
        return 0.0
    return max(0.0, 1.0 - np.var(r[ok]) / denom)


def choose_seasonal_d(y: np.ndarray, m: int) -> int:
    """One seasonal difference when the seasonality is strong."""
    return int(seasonal_strength(y, m) > SEASONAL_STRENGTH_THRESHOLD)
