"""The tile search on ties, and what it copies."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cantus.operators import blocks
from cantus.operators.blocks import SearchSpec, cross_join, self_join


@pytest.mark.parametrize("metric", ["cosine", "euclidean"])
def test_equal_vectors_give_exactly_k_pairs_a_row(metric):
    vectors = np.ones((300, 4)) / 2
    ids = np.arange(300)
    found = blocks._pairs_from_block(ids, ids, vectors, vectors, ~np.eye(300, dtype=bool), blocks.SearchSpec(metric=metric, k=10))
    assert len(found) == 3000
    assert found.groupby("item_id").similar_id.max().max() == 10


def test_rows_are_not_copied_for_every_tile(spark):
    rows = spark.range(300).select(F.col("id").alias("item_id"), F.array(F.sin("id"), F.cos("id")).alias("vector"))
    for pairs in (self_join(rows, 300, SearchSpec(k=2), 30), cross_join(rows.limit(50), 50, rows, 300, SearchSpec(k=2), 30)):
        plan = pairs._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" in plan
        assert "Exchange" not in plan
        assert "Generate" not in plan


@pytest.mark.parametrize("metric", ["cosine", "euclidean"])
def test_products_of_two_tiles_take_little_memory(metric):
    """Products are looked at in blocks that fit a core's cache, and the best of all blocks are kept."""
    vectors = np.random.default_rng(3).normal(size=(5_000, 8)).astype(np.float32)
    table = pa.table({"item_id": np.arange(5_000), "vector": vectors.tolist()})
    search = blocks.BlockSearch(table, SearchSpec(metric=metric, k=3, min_cosine=9.0, max_distance=1.1))
    tracemalloc.start()
    search.compare(table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 15e6
    found = search.finish().to_pandas().sort_values(["item_id", "score", "similar_id"], ascending=[True, metric != "cosine", True])
    wide = vectors[:100].astype(np.float64)
    scores = wide @ vectors.T if metric == "cosine" else np.linalg.norm(wide[:, None] - vectors, axis=2)
    for i, row in enumerate(scores):
        passed = [j for j in np.argsort(-row if metric == "cosine" else row) if j != i and (row[j] > 9.0 if metric == "cosine" else row[j] < 1.1)]
        assert found[found.item_id == i].similar_id.tolist() == passed[:3]
