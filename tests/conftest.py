"""Shared fixtures: one local Spark session, the test-data folders and a
comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from salescast.session import build_session

TABLES = ["stores", "store_features", "weekly_sales", "forecast_weeks", "documents"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="salescast-test-ckpt-")
    session = build_session(
        "salescast-tests",
        master="local[8]",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": checkpoint,
            "spark.driver.memory": "8g",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return sf_dir("sf0.01")


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).fetchdf()
    con.close()
    return out


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp)):
        t = pd.Timestamp(v)
        return t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
        if isinstance(v, list):
            return tuple(v)
        return _norm(v)
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm(v) for v in rec))
    return rows


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_rows_equal(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                      abs_tol: float = 1e-9) -> None:
    """Compare two frames as multisets of rows, floats within tolerance."""
    assert list(actual.columns) == list(expected.columns), (actual.columns, expected.columns)
    cols = list(actual.columns)
    a = sorted(_rows(actual, cols), key=_key)
    e = sorted(_rows(expected, cols), key=_key)
    assert len(a) == len(e), f"{len(a)} rows vs {len(e)} expected"
    for ra, re_ in zip(a, e):
        for ca, ce, name in zip(ra, re_, cols):
            if isinstance(ca, float) or isinstance(ce, float):
                if ca is None or ce is None:
                    assert ca is None and ce is None, (name, ra, re_)
                else:
                    assert math.isclose(ca, ce, rel_tol=rel, abs_tol=abs_tol), (name, ra, re_)
            else:
                assert ca == ce, (name, ra, re_)


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()


def compare_with_sql(spark_df, sql: str, data_dir: str, **tol) -> None:
    actual = spark_frame(spark_df)
    expected = duckdb_frame(sql, data_dir)
    assert_rows_equal(actual, expected, **tol)
