"""Neighbour lists, live search and the stored-or-live recommendation on 2-D vectors built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cantus.operators.neighbors import dense_neighbors, label_pairs
from cantus.operators.serving import live_recommend, recommend_keys

# Songs, artists and texts below are made up for the test.
VECTORS = [
    (0, "A", "x", [1.0, 0.0]),
    (1, "B", "y", [0.8, 0.6]),
    (2, "C", "z", [0.6, 0.8]),
    (3, "D", "w", [0.0, 1.0]),
    (4, "E", "v", [-1.0, 0.0]),
    (5, "A", "x", [0.96, 0.28]),
    (6, "F", "u", [0.0, 0.0]),
]


@pytest.fixture()
def vectors(spark):
    return spark.createDataFrame(VECTORS, "track_id long, artist string, song string, vector array<double>").select(
        "track_id", "artist", "song", F.col("vector").cast("array<float>").alias("vector")
    )


@pytest.fixture()
def stored(vectors):
    ranked = dense_neighbors(vectors)
    keys = vectors.select(F.col("track_id").alias("item_id"), "artist", "song")
    return label_pairs(ranked.withColumnRenamed("track_id", "item_id"), keys).withColumnRenamed("item_id", "track_id")


def test_stored_lists(stored):
    lists = {}
    for r in stored.orderBy("track_id", "rank").collect():
        lists.setdefault(r.track_id, []).append(r.similar_id)
    assert lists == {0: [5, 1, 2], 1: [2, 5, 0, 3], 2: [1, 3, 5, 0], 3: [2, 1], 5: [0, 1, 2]}


def test_live_excludes_every_row_of_the_key(spark, vectors):
    keys = spark.createDataFrame([("A", "x")], "artist string, song string")
    rows = live_recommend(keys, vectors).orderBy("rank").collect()
    assert [r.similar_id for r in rows] == [1, 2, 3, 4]
    assert [round(r.distance, 6) for r in rows] == [0.2, 0.4, 1.0, 2.0]
    assert {r.item_id for r in rows} == {0}


def test_recommend_branches(spark, vectors, stored):
    keys = spark.createDataFrame([("D", "w"), ("A", "x"), ("E", "v"), ("F", "u"), ("Q", "none")], "artist string, song string")
    rows = recommend_keys(keys, stored, vectors).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault((r.artist, r.song), []).append(r)
    assert sorted(r.similar_id for r in by_key[("D", "w")]) == [1, 2]
    assert sorted(r.rank for r in by_key[("A", "x")]) == [1, 1, 2, 2, 3, 3]
    live = sorted(by_key[("E", "v")], key=lambda r: r.rank)
    assert [r.similar_id for r in live] == [3, 2, 1, 5, 0]
    assert {r.origin for r in live} == {"live"} and {r.match_pct for r in live} == {0}
    assert ("F", "u") not in by_key and ("Q", "none") not in by_key
    pct = {r.similar_id: r.match_pct for r in by_key[("D", "w")]}
    assert pct == {2: 80, 1: 60}
