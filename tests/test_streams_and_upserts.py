"""Upserts and streams: order independence, idempotent replays, restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from salescast.operators.current import latest_valid_sales
from salescast.sources import RetailTables
from salescast.sources.ingest import split_by_arrival, upsert_weekly_sales
from salescast.sources.schemas import SALES_SCHEMA
from salescast.sources.tables import _nullable
from salescast.sources.tables_io import read_layout, read_week_buckets, write_week_buckets
from salescast.streaming import feed
from tests.conftest import assert_rows_equal, sf_dir


def _sorted(df):
    return df.toPandas()


def test_upsert_equals_batch_for_any_cutoff_and_is_idempotent(spark):
    t = RetailTables.load(spark, sf_dir("sf0.001"))
    expected = _sorted(latest_valid_sales(t.weekly_sales, t.stores))
    schema = _nullable(SALES_SCHEMA)
    for cutoff, buckets in ((dt.datetime(2016, 3, 1, tzinfo=dt.timezone.utc), 1),
                            (dt.datetime(2017, 6, 1, tzinfo=dt.timezone.utc), 3)):
        base = tempfile.mkdtemp(prefix="upsert-")
        table = os.path.join(base, "table")
        before, after = split_by_arrival(t.weekly_sales, cutoff)
        write_week_buckets(spark, latest_valid_sales(before, t.stores), table, buckets)
        upsert_weekly_sales(spark, table, os.path.join(base, "s1"), after, t.stores)
        assert read_layout(spark, table) == buckets
        got = _sorted(read_week_buckets(spark, table, schema))
        assert_rows_equal(got, expected)
        # Merging the same batch again changes nothing.
        upsert_weekly_sales(spark, table, os.path.join(base, "s2"), after, t.stores)
        assert_rows_equal(_sorted(read_week_buckets(spark, table, schema)), expected)
        # An older batch never overwrites newer records.
        upsert_weekly_sales(spark, table, os.path.join(base, "s3"), before, t.stores)
        assert_rows_equal(_sorted(read_week_buckets(spark, table, schema)), expected)


def test_interrupted_upsert_is_published_again(spark):
    t = RetailTables.load(spark, sf_dir("sf0.001"))
    base = tempfile.mkdtemp(prefix="upsert-stopped-")
    table, staging = os.path.join(base, "table"), os.path.join(base, "staging")
    before, after = split_by_arrival(t.weekly_sales, dt.datetime(2017, 6, 1, tzinfo=dt.timezone.utc))
    write_week_buckets(spark, latest_valid_sales(before, t.stores), table, 1)
    upsert_weekly_sales(spark, table, staging, after, t.stores)
    # The state between deleting an old partition and moving the new one in.
    week = next(d for d in sorted(os.listdir(staging)) if d.startswith("date=") and d < "date=2017-06")
    os.rename(os.path.join(table, week), os.path.join(base, "lost"))
    upsert_weekly_sales(spark, table, staging, after, t.stores)
    got = _sorted(read_week_buckets(spark, table, _nullable(SALES_SCHEMA)))
    assert_rows_equal(got, _sorted(latest_valid_sales(t.weekly_sales, t.stores)))


def test_late_records_that_differ_in_the_flag_count_apart(spark):
    scratch = tempfile.mkdtemp(prefix="stream-late-")
    week, arrived = dt.date(2016, 1, 1), dt.datetime(2016, 1, 20)
    rows = [(1, 1, week, 5.0, flag, arrived) for flag in (True, False, False)]
    for i in range(2):  # the second file repeats the first
        (spark.createDataFrame(rows, feed.FEED_SCHEMA).coalesce(1)
         .write.parquet(os.path.join(scratch, "landing", f"part-{i}")))
    paths = feed.StreamPaths(os.path.join(scratch, "job"))
    feed.run_to_end(feed.start_late_rows_by_week(
        spark, os.path.join(scratch, "landing", "part-*"), paths, max_files_per_trigger=1))
    got = feed.read_result(spark, paths, feed.LATE_BY_WEEK_SCHEMA, bucketed=False).collect()
    assert [(r.date, r.n_late, r.max_delay_days) for r in got] == [(week, 2, 19)]
    # Only the last micro-batch may still need its staging copy.
    assert len(os.listdir(paths.staging)) <= 1


def _land_in_pieces(spark, data_dir, folder, pieces):
    """Write the feed as ``pieces`` files in arrival order."""
    sales = RetailTables.load(spark, data_dir).weekly_sales
    ranked = sales.withColumn("_us", F.unix_micros("received_at"))
    cuts = ranked.approxQuantile("_us", [i / pieces for i in range(1, pieces)], 0.0)
    edges = [None, *cuts, None]
    paths = []
    for i in range(pieces):
        part = ranked
        if edges[i] is not None:
            part = part.where(F.col("_us") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("_us") <= edges[i + 1])
        path = os.path.join(folder, f"part-{i:03d}")
        part.drop("_us").coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def test_stream_restart_and_replay_give_the_batch_result(spark):
    data_dir = sf_dir("sf0.001")
    t = RetailTables.load(spark, data_dir)
    expected = _sorted(latest_valid_sales(t.weekly_sales, t.stores))
    scratch = tempfile.mkdtemp(prefix="stream-")
    staged = os.path.join(scratch, "staged")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    pieces = _land_in_pieces(spark, data_dir, staged, 4)
    files = []
    for p in pieces:
        files += [os.path.join(p, f) for f in sorted(os.listdir(p)) if f.endswith(".parquet")]
    paths = feed.StreamPaths(os.path.join(scratch, "job"))

    def land(upto):
        for i, f in enumerate(files[:upto]):
            target = os.path.join(landing, f"{i:04d}.parquet")
            if not os.path.exists(target):
                with open(f, "rb") as src, open(target, "wb") as dst:
                    dst.write(src.read())

    # First run sees half of the files, then stops.
    land(len(files) // 2)
    feed.run_to_end(feed.start_latest_sales(spark, landing, t.stores, paths,
                                            max_files_per_trigger=1, store_buckets=2))
    # The rest arrives; a restart continues from the checkpoint.
    land(len(files))
    feed.run_to_end(feed.start_latest_sales(spark, landing, t.stores, paths,
                                            max_files_per_trigger=1))
    got = _sorted(feed.read_result(spark, paths, feed.FEED_SCHEMA))
    assert_rows_equal(got, expected)
    # Losing the record of the last committed batch makes the stream replay
    # it; the merge is idempotent, so the table does not change.
    commits = os.path.join(paths.checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    feed.run_to_end(feed.start_latest_sales(spark, landing, t.stores, paths,
                                            max_files_per_trigger=1))
    assert_rows_equal(_sorted(feed.read_result(spark, paths, feed.FEED_SCHEMA)), expected)


def test_store_week_totals_stream_in_pieces(spark):
    from salescast.operators.current import current_sales
    from salescast.operators.reports import store_week_totals
    data_dir = sf_dir("sf0.001")
    sales = RetailTables.load(spark, data_dir).weekly_sales
    expected = _sorted(store_week_totals(current_sales(sales)).select(
        "store", "date", "total_sales", "n_depts"))
    scratch = tempfile.mkdtemp(prefix="stream-totals-")
    pieces = _land_in_pieces(spark, data_dir, os.path.join(scratch, "staged"), 3)
    paths = feed.StreamPaths(os.path.join(scratch, "job"))
    source = os.path.join(scratch, "staged", "part-*")
    feed.run_to_end(feed.start_store_week_totals(spark, source, paths, max_files_per_trigger=1,
                                                 store_buckets=3))
    got = _sorted(feed.read_result(spark, paths, feed.TOTALS_SCHEMA).select(
        "store", "date", "total_sales", "n_depts"))
    assert len(pieces) == 3
    assert_rows_equal(got, expected)
