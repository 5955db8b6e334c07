"""Streams resume from their checkpoint and end equal to the batch jobs over the same rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from cantus.operators import hashed, items as item_ops
from cantus.plans.serving import recommend_requests, vectors_of
from cantus.sources.tables import read_stored_neighbors
from cantus.streaming import jobs

# Songs, artists and texts below are made up for the test.
LYRICS = "track_id long, artist string, song string, link string, text string"
REQUESTS = (
    "request_id long, requested_at timestamp, received_at timestamp, channel string, label string, artist string, song string"
)


def _write(spark, rows, schema, folder, name):
    """Add one Parquet file to the stream's source folder, as a new delivery."""
    os.makedirs(folder, exist_ok=True)
    staged = os.path.join(folder + "-staging", name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staged)
    part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    os.replace(os.path.join(staged, part), os.path.join(folder, name + ".parquet"))


def test_catalog_stream_restart_equals_batch(spark, scratch_dir):
    src = os.path.join(scratch_dir, "lyrics")
    first = [(1, "A", "one", None, " rain rain night "), (2, "B", "", None, "sun"), (3, "C", "x", None, "the a")]
    second = [(1, "A", "one", None, " rain rain night "), (4, "D", "y", None, "night\r\nsun")]
    _write(spark, first, LYRICS, src, "part1")
    ckpt, out = os.path.join(scratch_dir, "ckpt"), os.path.join(scratch_dir, "out")
    jobs.ingest_catalog_stream(spark, src, ckpt, out)
    _write(spark, second, LYRICS, src, "part2")
    items = jobs.ingest_catalog_stream(spark, src, ckpt, out)
    again = jobs.ingest_catalog_stream(spark, src, ckpt, out)
    batch = item_ops.prepare_items(spark.createDataFrame(first + second, LYRICS))
    assert sorted(items.collect()) == sorted(batch.collect()) == sorted(again.collect())


def test_a_track_completed_later_is_taken_in(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "lyrics"), os.path.join(scratch_dir, "out")
    _write(spark, [(1, "A", "one", None, None), (2, None, "two", None, "sun")], LYRICS, src, "part1")
    assert jobs.ingest_catalog_stream(spark, src, out=out).isEmpty()
    _write(spark, [(1, "A", "one", None, "rain"), (2, None, "two", None, "sun")], LYRICS, src, "part2")
    assert [tuple(r) for r in jobs.ingest_catalog_stream(spark, src, out=out).collect()] == [(1, "A", "one", "rain")]
    assert sorted(r.track_id for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()) == [1, 2]


def test_requests_are_answered_once_over_restarts(spark, scratch_dir, sf_small):
    """Deliveries that overlap, with a restart after each, end equal to one batch over the whole log."""
    log = spark.read.parquet(os.path.join(sf_small, "song_requests.parquet")).select(*(c.split()[0] for c in REQUESTS.split(", ")))
    src, out = os.path.join(scratch_dir, "requests"), os.path.join(scratch_dir, "out")
    for night, part in enumerate(("request_id % 3 < 2", "request_id % 3 > 0")):
        _write(spark, log.where(part).collect(), REQUESTS, src, f"part{night}")
        got = jobs.recommend_requests_stream(spark, src, sf_small, out=out)
    tables = (read_stored_neighbors(spark, sf_small), vectors_of(spark, sf_small))
    answers, failed = recommend_requests(log, *tables)
    key = ["request_id", "origin", "item_id", "similar_id", "rank"]
    assert Counter(got.select(*key).collect()) == Counter(answers.select(*key).collect())
    unresolved = spark.read.parquet(os.path.join(out, "unresolved")).select("request_id", "reason")
    assert Counter(unresolved.collect()) == Counter(failed.select("request_id", "reason").collect())


def test_hashed_tf_stream_equals_batch(spark, scratch_dir):
    src = os.path.join(scratch_dir, "lyrics")
    rows = [(1, "A", "one", None, "rain rain night"), (2, "B", "two", None, "sun night"), (2, "B", "two", None, "sun night")]
    _write(spark, rows[:2], LYRICS, src, "part1")
    _write(spark, rows[2:], LYRICS, src, "part2")
    got = jobs.hashed_tf_stream(spark, src, os.path.join(scratch_dir, "c"), os.path.join(scratch_dir, "o"), max_files=1)
    batch = hashed.hashed_tf(item_ops.prepare_items(spark.createDataFrame(rows, LYRICS)))
    assert sorted(got.collect()) == sorted(batch.select("item_id", "slot", "count").collect())


def test_hourly_counts_accept_late_rows(spark, scratch_dir):
    src = os.path.join(scratch_dir, "requests")
    t0 = dt.datetime(2026, 3, 2, 10, 15)
    on_time = [(i, t0 + dt.timedelta(hours=i), t0 + dt.timedelta(hours=i), "page", "L", None, None) for i in range(1, 12)]
    late = [(100, t0, t0 + dt.timedelta(hours=11), "api", None, "A", "s"), (1, on_time[0][1], on_time[0][2], "page", "L", None, None)]
    _write(spark, on_time, REQUESTS, src, "part1")
    _write(spark, late, REQUESTS, src, "part2")
    got = jobs.request_counts_hourly_stream(spark, src, os.path.join(scratch_dir, "c"), os.path.join(scratch_dir, "o"), max_files=1)
    counts = {(r.window_start.hour, r.channel): r.requests for r in got.collect()}
    assert counts[(10, "api")] == 1
    assert counts[(11, "page")] == 1
    assert sum(v for (h, c), v in counts.items() if c == "page") == 11


def test_a_new_output_folder_starts_the_stream_anew(spark, scratch_dir):
    src = os.path.join(scratch_dir, "requests")
    t0 = dt.datetime(2026, 3, 2, 10, 15)
    _write(spark, [(1, t0, t0, "page", "L", None, None)], REQUESTS, src, "part1")
    one, two = (os.path.join(scratch_dir, o) for o in ("one", "two"))
    first = jobs.request_counts_hourly_stream(spark, src, out=one).collect()
    assert len(first) == 1
    assert jobs.request_counts_hourly_stream(spark, src, out=two).collect() == first
    assert jobs.request_counts_hourly_stream(spark, src, out=one).collect() == first
    assert spark.read.parquet(os.path.join(one, "counts")).collect() == first
