"""Stationarity tests of every series.

Rows are hash-partitioned by series with an explicit partition count, so
adaptive execution cannot pack many CPU-heavy series into one task, and
sorted by series and date within each partition. ``mapInPandas`` then
streams each partition in Arrow batches: a batch is split into its series
with one groupby, a small NumPy function runs per series, and one output
frame is built per batch. A series that continues into the next batch is
carried over, so memory holds one batch and one series, and the per-series
cost is the NumPy work rather than a pandas round trip per group. A series
that cannot be tested or fitted gets a ``status`` instead of failing the
job.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.operators import unitroot
from salescast.session import ship_package

SERIES = ["store", "dept"]


def series_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, spark.sparkContext.defaultParallelism * 4)


def _apply(pdf: pd.DataFrame, fn) -> list[dict]:
    rows: list[dict] = []
    for _, series in pdf.groupby(SERIES, sort=False):
        rows.extend(fn(series.reset_index(drop=True)))
    return rows


def _per_series(rows: DataFrame, fn, schema: str) -> DataFrame:
    """Run ``fn`` (one series, sorted by date -> list of output rows) on
    every series; see the module notes."""
    ship_package(rows.sparkSession)
    ordered = rows.repartition(series_partitions(rows), *SERIES).sortWithinPartitions(
        *SERIES, "date")

    def run(batches):
        carry = None
        for pdf in batches:
            if carry is not None:
                pdf = pd.concat([carry, pdf], ignore_index=True)
            if pdf.empty:
                continue
            tail = ((pdf["store"].to_numpy() == pdf["store"].iat[-1])
                    & (pdf["dept"].to_numpy() == pdf["dept"].iat[-1]))
            carry = pdf[tail]
            out = _apply(pdf[~tail], fn)
            if out:
                yield _conform(pd.DataFrame(out), schema)
        if carry is not None and len(carry):
            yield _conform(pd.DataFrame(_apply(carry, fn)), schema)

    return ordered.mapInPandas(run, schema)


def _conform(pdf: pd.DataFrame, schema: str) -> pd.DataFrame:
    """Columns in schema order with plain NumPy dtypes, so that all-null
    columns still convert to the declared Arrow types (integers with
    nulls travel as floats and are cast back by Arrow)."""
    fields = [f.split() for f in schema.split(", ")]
    out = pdf.reindex(columns=[name for name, _ in fields])
    for name, typ in fields:
        col = out[name]
        if typ == "double":
            num = pd.to_numeric(col, errors="coerce").astype("float64")
            out[name] = num.where(np.isfinite(num), np.nan)
        elif typ in ("int", "long"):
            num = pd.to_numeric(col, errors="coerce")
            out[name] = num.astype("float64") if num.isna().any() else num.astype("int64")
        elif typ in ("boolean", "string"):
            out[name] = col.astype(object).where(col.notna(), None)
    return out


def _status_of(exc: Exception) -> str:
    msg = str(exc)
    return msg if msg in {"too_short", "constant", "singular"} else "failed"


ADF_SCHEMA = (
    "store long, dept long, n_rows int, n_obs int, used_lag int, adf_stat double, "
    "p_value double, crit_1pct double, crit_5pct double, crit_10pct double, aic double, "
    "is_stationary boolean, status string"
)


def _adf_one(pdf: pd.DataFrame) -> list[dict]:
    out = {"store": int(pdf["store"].iloc[0]), "dept": int(pdf["dept"].iloc[0]),
           "n_rows": len(pdf)}
    try:
        res = unitroot.adf_test(pdf["weekly_sales"].to_numpy(float))
        res["is_stationary"] = bool(res["adf_stat"] < res["crit_5pct"] and res["p_value"] < 0.05)
        out.update(res, status="ok")
    except (ValueError, np.linalg.LinAlgError) as exc:
        out.update(status=_status_of(exc))
    return [out]


def adf_by_series(rows: DataFrame) -> DataFrame:
    """Augmented Dickey-Fuller test of every series (lag by AIC).

    ``rows`` are model rows (store, dept, date, weekly_sales > 0).
    """
    return _per_series(rows.select(*SERIES, "date", "weekly_sales"), _adf_one, ADF_SCHEMA)


def stationarity_summary(adf: DataFrame) -> DataFrame:
    """Count stationary, non-stationary and untestable series. A series is
    stationary when its statistic is below the 5% critical value and its
    p-value is below 0.05."""
    verdict = (
        F.when(F.col("status") != "ok", F.lit("untestable"))
        .when(F.col("is_stationary"), F.lit("stationary"))
        .otherwise(F.lit("non_stationary"))
    )
    return adf.groupBy(verdict.alias("verdict")).agg(F.count("*").alias("n_series"))
