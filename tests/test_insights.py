"""Reports on recommendations, against plain Python over small tables or against the jobs they build on.

Requests, songs and vectors in these tests are made up.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np

from cantus.operators import hashed, neighbors, sketches
from cantus.plans import insights, serving
from cantus.sources.tables import read_parquet

REQUESTS = "request_id long, requested_at timestamp, received_at timestamp, channel string, label string, artist string, song string"


def test_exposure_counts_the_answers(spark, sf_small):
    answers = serving.recommend_requests_job(spark, sf_small).select("request_id", "similar_id", "origin").distinct().collect()
    expected = defaultdict(lambda: {"stored": 0, "live": 0})
    for r in answers:
        expected[r.similar_id][r.origin] += 1
    got = insights.song_exposure_job(spark, sf_small).collect()
    assert len({r.track_id for r in got}) == len(got) == serving.vectors_of(spark, sf_small).count()
    for r in got:
        assert (r.stored, r.live) == (expected[r.track_id]["stored"], expected[r.track_id]["live"])
        assert r.shown == r.stored + r.live


def test_similar_artists_equal_brute_force(spark, sf_mid):
    means = defaultdict(list)
    for r in serving.vectors_of(spark, sf_mid).collect():
        if any(r.vector):
            means[r.artist].append(np.array(r.vector, float))
    means = {a: np.mean(v, axis=0) for a, v in means.items()}
    got = defaultdict(list)
    for r in insights.similar_artists_job(spark, sf_mid).orderBy("artist", "rank").collect():
        got[r.artist].append((r.similar_artist, round(r.cosine, 5)))
    assert set(got) == set(means)
    for artist, mean in means.items():
        cosines = [(-round(float(mean @ m / np.linalg.norm(mean) / np.linalg.norm(m)), 6), a) for a, m in means.items() if a != artist]
        assert got[artist] == [(a, round(-c, 5)) for c, a in sorted(cosines)[:10]] or np.allclose(
            [c for _, c in got[artist]], [-c for c, _ in sorted(cosines)[:10]], atol=2e-5
        )


def test_requests_are_recovered_up_to_case_and_white_space(spark):
    at = datetime(2026, 3, 2, 12)
    requests = [
        (1, at, at, "page", "ana  b - Café  Sol", None, None),
        (1, at, at, "page", "ana  b - Café  Sol", None, None),
        (2, at, at, "page", "Ana B - Cafe Sol", None, None),
        (3, at, at, "api", None, "ANA B", "café sol"),
        (4, at, at, "page", "Ana B - Café Sol", None, None),
        (5, at, at, "page", None, None, None),
        (6, at, at, "api", None, "Ana B", None),
    ]
    songs = spark.createDataFrame([(8, "Ana B", "Café Sol"), (7, "ana b", "Café Sol")], "track_id long, artist string, song string")
    got = insights.recover_requests(spark.createDataFrame(requests, REQUESTS), songs).collect()
    assert sorted(map(tuple, got)) == [(1, "ana b", "Café Sol", 7), (3, "ana b", "Café Sol", 7)]


def test_titles_that_read_as_missing(spark):
    rows = [(1, "A", "NA", "x", "t"), (1, "A", "NA", "x", "t"), (2, "null", "nan", "x", "t"), (3, "A", "NA (Live)", "x", "t"), (4, "A", "NA", "x", "")]
    lyrics = spark.createDataFrame(rows, "track_id long, artist string, song string, link string, text string")
    assert sorted(map(tuple, insights.songs_read_as_missing(lyrics).collect())) == [(1, "A", "NA", "song"), (2, "null", "nan", "artist")]


def test_latency_counts_the_first_answer(spark):
    at = datetime(2026, 3, 2, 23, 59, 50)
    requests = [(i, at, at, "api", None, "a", "b") for i in (1, 1, 2, 3)] + [(4, None, at, "api", None, "a", "b")]
    answers = [(1, 0, at + timedelta(seconds=90)), (1, 0, at + timedelta(seconds=20)), (2, 0, at - timedelta(seconds=1)), (4, 0, at), (9, 0, at)]
    answers = spark.createDataFrame(answers, "request_id long, batch_id long, written_at timestamp")
    (row,) = insights.latency_daily(spark.createDataFrame(requests, REQUESTS), answers).collect()
    assert (row.answered, row.p50_latency, row.max_latency) == (2, -1.0, 20.0)


def test_small_catalogs_are_stable(spark, sf_small):
    rows = insights.list_stability_job(spark, sf_small).collect()
    assert rows and all(r.survived_count == r.catalog_count <= r.resampled_count <= r.stored_count for r in rows)


def test_recall_of_hashed_vectors(spark, sf_small):
    row = insights.lsh_recall_hashed_job(spark, sf_small).first()
    assert 0 < row.found_pairs <= row.exact_pairs <= row.all_pairs
    assert row.recall >= 0.75 and row.found_pairs <= row.candidate_pairs <= row.all_pairs


def test_reach_equals_sets_of_songs(spark, sf_small):
    """The given log, and a part of it delivered twice, against plain sets."""
    log, songs = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("song_requests", "song_vectors"))
    catalog = {f"{r.artist} - {r.song}" for r in songs.select("artist", "song").collect() if r.song is not None}
    asked = defaultdict(set)
    for r in log.where("requested_at IS NOT NULL").collect():
        named = r.label if r.channel == "page" else f"{r.artist} - {r.song}" if r.channel == "api" and r.artist and r.song else None
        if named is not None:
            asked[r.requested_at.date()].add(named)
    days = sketches.sketch_requests(log).unionByName(sketches.sketch_requests(log.where("request_id % 3 = 0")))
    seen = set()
    for row in sketches.song_reach(days, sketches.sketch_catalog(songs)).orderBy("day").collect():
        today = asked.pop(row.day) & catalog
        new = today - seen
        seen |= today
        assert (row.songs, row.new_songs, row.songs_so_far) == (len(today), len(new), len(seen))
        assert math.isclose(row.catalog_share, len(seen) / len(catalog))
    assert seen and not asked


def test_reach_of_an_empty_log(spark, sf_small):
    log, songs = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("song_requests", "song_vectors"))
    assert sketches.song_reach(sketches.sketch_requests(log.limit(0)), sketches.sketch_catalog(songs)).isEmpty()
    (row, *_) = sketches.song_reach(sketches.sketch_requests(log), sketches.sketch_catalog(songs.limit(0))).collect()
    assert (row.songs, row.catalog_share) == (0, None)
