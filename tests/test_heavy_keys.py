"""Joins with heavy keys give the rows of a plain join, from parts of even size."""

from __future__ import annotations

from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from cantus.operators import heavy_keys, serving

ON = ["artist", "song"]


@pytest.fixture()
def log(spark):
    """Half of 4,000 requests ask for one song, a quarter for none."""
    artist = F.expr("CASE WHEN id % 2 = 0 THEN 'A' WHEN id % 4 = 1 THEN NULL ELSE concat('B', id % 500) END")
    return spark.range(4000).select(F.col("id").alias("request_id"), artist.alias("artist"), F.lit("s").alias("song"))


@pytest.fixture()
def lists(spark):
    return spark.createDataFrame([("A", "s", 1), ("A", "s", 2), ("B3", "s", 3), ("C", "s", 4), (None, "s", 5)], "artist string, song string, item int")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_equals_a_plain_join(log, lists, how):
    heavy = heavy_keys.heavy_keys(log, ON, shares=20, light_rows=0)
    assert heavy.count() == 2
    got = heavy_keys.join_evenly(log, lists, ON, "request_id", heavy, how)
    plain = log.join(lists, ON, how)
    assert got.columns == plain.columns
    assert Counter(got.collect()) == Counter(plain.collect())


def test_a_song_with_half_of_all_requests_is_dealt_evenly(log):
    parts = {r.key_hash: r.parts for r in heavy_keys.heavy_keys(log, ON, shares=20, light_rows=0).collect()}
    hashed = log.where("artist = 'A'").select(F.xxhash64(*ON).alias("key"), F.xxhash64("request_id").alias("deal")).collect()
    sizes = Counter(r.deal % parts[r.key] for r in hashed)
    assert len(sizes) == 10
    assert max(sizes.values()) < 1.5 * len(log.collect()) / 20


def test_no_heavy_keys(log, lists):
    for rows in (log, log.limit(0)):
        heavy = heavy_keys.heavy_keys(rows, ON)
        assert heavy.isEmpty()
        assert Counter(heavy_keys.join_evenly(rows, lists, ON, "request_id", heavy).collect()) == Counter(rows.join(lists, ON).collect())


def test_requests_for_heavy_songs_resolve_alike(spark, monkeypatch):
    """Half of a made-up log asks for one label, many labels are null, and one key is asked for often."""
    vectors = spark.createDataFrame([(1, "A", "s"), (2, "B", "t"), (3, "A", "s")], "track_id long, artist string, song string")
    channel = F.expr("CASE WHEN id % 10 < 7 THEN 'page' WHEN id % 10 < 9 THEN 'api' ELSE 'other' END")
    log = spark.range(2000).select(
        F.col("id").alias("request_id"),
        F.lit(None).cast("timestamp").alias("requested_at"),
        F.current_timestamp().alias("received_at"),
        channel.alias("channel"),
        F.expr("CASE WHEN id % 10 < 5 THEN 'A - s' WHEN id % 10 = 6 THEN 'no such song' END").alias("label"),
        F.expr("CASE WHEN id % 10 = 7 THEN 'B' END").alias("artist"),
        F.lit("t").alias("song"),
    )
    index, columns = serving.index_songs(vectors), ["request_id", "req_artist", "req_song", "artist", "song", "item_id", "reason"]
    plain = serving.resolve_requests(log, index).select(*columns).collect()
    monkeypatch.setattr(serving, "heavy_keys", partial(heavy_keys.heavy_keys, shares=20, light_rows=0))
    assert Counter(serving.resolve_requests(log, index).select(*columns).collect()) == Counter(plain)
    assert len(plain) == 2000
    assert Counter(r.reason for r in plain) == {None: 1200, "unknown_label": 400, "missing_song": 200, "invalid_channel": 200}
