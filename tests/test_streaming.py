"""The streamed store-week totals survive a stop and restart, and merges are idempotent."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime

import pyarrow.parquet as pq

from weekcast.operators.panel import latest_sales_versions
from weekcast.plans import jobs
from weekcast.plans import sql_equivalents as q
from weekcast.sources.tables import  read_table
from weekcast.streaming.store_weekly import run_store_weekly_stream

from .frames import assert_matches_sql


def _split_by_arrival(src: str, folder: str, parts: int):
    table = pq.read_table(src).sort_by("loaded_at")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_stream_resumes_after_restart(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-test-")
    staged = os.path.join(work, "staged")
    feed = os.path.join(work, "feed")
    os.makedirs(staged)
    os.makedirs(feed)
    files = _split_by_arrival(f"{sf001}/dept_sales.parquet", staged, 4)
    ckpt, table = os.path.join(work, "ckpt"), os.path.join(work, "totals")
    for f in files[:2]:
        os.link(f, os.path.join(feed, os.path.basename(f)))
    first = run_store_weekly_stream(spark, feed, ckpt, table, 1)
    assert first.count() > 0
    for f in files[2:]:
        os.link(f, os.path.join(feed, os.path.basename(f)))
    final = run_store_weekly_stream(spark, feed, ckpt, table)
    assert_matches_sql(final, q.STREAM_STORE_WEEKLY_SQL, sf001, ["Store", "Date"])
    # The totals come from the written table: the stream keeps no state that grows with the feed.
    assert not os.path.exists(os.path.join(ckpt, "state"))
    # A micro-batch that was stopped after writing is written again on restart.
    spark.read.parquet(table).write.parquet(f"{work}/repeat")
    spark.read.parquet(f"{work}/repeat").write.mode("append").parquet(table)
    assert_matches_sql(run_store_weekly_stream(spark, feed, ckpt, table), q.STREAM_STORE_WEEKLY_SQL, sf001, ["Store", "Date"])


def test_stream_reads_a_table_that_is_a_folder_of_part_files(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-folder-")
    read_table(spark, sf001, "dept_sales").repartition(3).write.parquet(f"{work}/dept_sales.parquet")
    assert_matches_sql(jobs.stream_store_weekly(spark, work), q.STREAM_STORE_WEEKLY_SQL, sf001, ["Store", "Date"])
