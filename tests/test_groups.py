"""Song groups and the evaluation of recommendations on small tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from cantus.operators import groups
from cantus.plans import insights
from cantus.sources.tables import assemble_vectors, read_song_vectors, read_stored_neighbors


def mean_cosine(x, labels):
    total = 0.0
    for g in set(labels):
        members = x[labels == g].sum(axis=0)
        total += np.linalg.norm(members)
    return total / len(x)


def test_groups_are_settled_and_tight(spark, sf_mid):
    vectors = {r.track_id: np.array(r.vector, dtype=float) for r in assemble_vectors(read_song_vectors(spark, sf_mid)).collect()}
    rows = insights.group_songs_job(spark, sf_mid).collect()
    assert {r.track_id for r in rows} == {t for t, v in vectors.items() if v.any()}
    sizes = Counter(r.group_id for r in rows)
    assert sorted(sizes) == list(range(1, 51))
    assert [sizes[g] for g in sorted(sizes)] == sorted(sizes.values(), reverse=True)
    x = np.stack([vectors[r.track_id] / np.linalg.norm(vectors[r.track_id]) for r in rows])
    labels = np.array([r.group_id for r in rows])
    centres = np.stack([x[labels == g].sum(axis=0) for g in range(1, 51)])
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    own = (x * centres[labels - 1]).sum(axis=1)
    assert np.allclose(own, [r.cosine for r in rows], atol=1e-6)
    assert ((x @ centres.T).max(axis=1) > own + 1e-6).mean() <= 0.01
    rng, best = np.random.default_rng(0), 0.0
    for _ in range(10):
        at = x[rng.choice(len(x), 50, replace=False)]
        for _ in range(60):
            near = (x @ at.T).argmax(axis=1)
            at = np.stack([x[near == g].sum(axis=0) if (near == g).any() else at[g] for g in range(50)])
            at /= np.linalg.norm(at, axis=1, keepdims=True)
        best = max(best, mean_cosine(x, near))
    assert own.mean() >= 0.95 * best


@pytest.mark.parametrize("k", [3, 5, 9])
def test_few_distinct_vectors(spark, k):
    rows = [(i, [float(i % 5 == j) for j in range(5)]) for i in range(23)]
    found = groups.group_vectors(spark.createDataFrame(rows, "item_id long, vector array<float>"), k).collect()
    members = defaultdict(set)
    for r in found:
        members[r.centre].add(r.item_id % 5)
    assert len(found) == 23
    assert len(members) == min(k, 5)
    assert sum(map(len, members.values())) == 5


def test_same_artist_hits(spark):
    stored = [(1, "A", "x", 2, "A", "y", 0.5, 1), (1, "A", "x", 3, "B", "x", 0.6, 2), (1, "A", "x", 4, "A", "x", 0.7, 3), (3, "B", "x", 1, "A", "x", 0.6, 1)]
    stored = spark.createDataFrame(stored, "track_id long, artist string, song string, similar_id long, similar_artist string, similar_song string, distance double, rank int")
    vectors = [(1, "A", "x", [1.0, 0.0]), (2, "A", "y", [0.8, 0.6]), (3, "B", "x", [0.0, 0.0]), (4, "A", "x", [1.0, 0.0])]
    vectors = spark.createDataFrame(vectors, "track_id long, artist string, song string, vector array<float>")
    found = {tuple(r) for r in insights.evaluate_recommendations(stored, vectors).collect()}
    assert found == {("A", 1, 2, 1, 1, 1, 0.75), ("B", 1, 1, 0, 0, 0, 0.25)}


def test_reports_cover_every_artist(spark, sf_small):
    rows = insights.evaluate_recommendations_job(spark, sf_small).collect()
    assert {r.artist for r in rows} == {r.artist for r in read_stored_neighbors(spark, sf_small).select("artist").distinct().collect()}
    saved = insights.search_savings_job(spark, sf_small).first()
    assert 0 < saved.postings_read <= saved.postings + saved.pairs and saved.searches**2 == saved.pairs
