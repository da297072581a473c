"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import inspect

from salescast.__main__ import jobs
from salescast.plans import reports


def test_registry_holds_every_job_of_the_plans():
    registry = jobs()
    assert len(registry) >= 80
    assert registry["store_yearly_sales"] is reports.store_yearly_sales
    for fn in registry.values():
        assert list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]


def test_job_result_written(spark, small_dir, tmp_path):
    out = str(tmp_path / "yearly")
    jobs()["yearly_sales"](spark, small_dir).write.mode("overwrite").parquet(out)
    written = spark.read.parquet(out)
    expected = reports.yearly_sales(spark, small_dir)
    assert sorted(written.collect()) == sorted(expected.collect())
