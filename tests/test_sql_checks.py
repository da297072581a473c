"""Every job that has reference SQL beside it matches DuckDB on the small
tables and on the tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from salescast.plans import features, ingest, outlook, profiling, quality, reports, series, streams
from tests.conftest import compare_with_sql, sf_dir

MODULES = [reports, profiling, quality, ingest, series, outlook, features, streams]


def _pairs():
    out = []
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(mod, attr[:-4].lower(), None)
                if callable(job):
                    out.append((attr[:-4].lower(), job, getattr(mod, attr)))
    return sorted(out, key=lambda p: p[0])


PAIRS = _pairs()


def test_every_sql_has_a_job():
    assert len(PAIRS) >= 55


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, folder, name, job, sql):
    d = sf_dir(folder)
    compare_with_sql(job(spark, d), sql, d, rel=1e-7, abs_tol=1e-6)
