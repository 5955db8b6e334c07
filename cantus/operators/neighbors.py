"""Similarity joins and per-item top-k neighbour lists in the three vector spaces.

* hashed TF-IDF (flow A, sparse): distance ``sqrt(2 - 2 cosine)`` below 1.1;
* vocabulary TF-IDF (flow B, sparse): cosine above 0.395;
* latent vectors (dense float): Euclidean distance below 1.1, from the differences.

Zero vectors take no part in any search. Sparse vectors are searched by inverted lists
(:mod:`cantus.operators.inverted`), dense ones in the tile engine of
:mod:`cantus.operators.blocks`; ranking is one window per item over at most ``k`` rows
per task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cantus.config import cut_lineage
from cantus.operators.blocks import TILE_ROWS, SearchSpec, cross_join, lsh_self_join, rank_pairs, self_join, sparse_rows
from cantus.operators.inverted import search_among
from cantus.operators.lsh import BUCKET_LENGTH, bucket_arrays, dense_bucket_array, sparse_buckets

#: Distance bound of the neighbour lists: unit vectors closer than 1.1 (cosine above 0.395).
MAX_DISTANCE = 1.1
#: Cosine bound equal to :data:`MAX_DISTANCE` for unit vectors.
MIN_COSINE = 0.395
#: Length of every neighbour list.
TOP_K = 10


def is_nonzero(vector: F.Column) -> F.Column:
    """True when a dense vector has at least one non-zero value."""
    return F.exists(vector, lambda x: x != 0)


def dense_rows(vectors: DataFrame, id_col: str = "track_id") -> DataFrame:
    """``item_id, vector`` of the non-zero dense vectors (``vector: array<float>``)."""
    return vectors.select(F.col(id_col).alias("item_id"), "vector").where(is_nonzero(F.col("vector")))


def similarity_join_exact(vectors: DataFrame, max_distance: float = MAX_DISTANCE, tile_rows: int = TILE_ROWS) -> DataFrame:
    """``track_id, similar_id, distance`` for every ordered pair of different non-zero vectors closer than ``max_distance``."""
    rows = dense_rows(vectors)
    pairs = self_join(rows, rows.count(), SearchSpec(metric="euclidean", max_distance=max_distance), tile_rows)
    return pairs.select(F.col("item_id").alias("track_id"), "similar_id", F.col("score").alias("distance"))


def similarity_join_lsh(
    vectors: DataFrame,
    dirs: np.ndarray,
    bucket_length: float = BUCKET_LENGTH,
    max_distance: float = MAX_DISTANCE,
    tile_rows: int = 2000,
) -> DataFrame:
    """Like :func:`similarity_join_exact`, but only over LSH candidates (a shared bucket in any table)."""
    rows = dense_rows(vectors).withColumn("buckets", dense_bucket_array(F.col("vector"), dirs, bucket_length))
    spec = SearchSpec(metric="euclidean", max_distance=max_distance, shared_bucket=True)
    pairs = lsh_self_join(rows, spec, tile_rows)
    return pairs.select(F.col("item_id").alias("track_id"), "similar_id", F.col("score").alias("distance"))


def dense_neighbors(
    vectors: DataFrame, k: int = TOP_K, max_distance: float = MAX_DISTANCE, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """``track_id, similar_id, distance, rank``: up to ``k`` nearest non-zero vectors below ``max_distance``."""
    rows = dense_rows(vectors)
    spec = SearchSpec(metric="euclidean", max_distance=max_distance, k=k)
    ranked = rank_pairs(self_join(rows, rows.count(), spec, tile_rows), k, descending=False)
    return ranked.select(F.col("item_id").alias("track_id"), "similar_id", F.col("score").alias("distance"), "rank")


def dense_neighbors_of(
    queries: DataFrame, vectors: DataFrame, k: int = TOP_K, max_distance: float = MAX_DISTANCE, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """:func:`dense_neighbors` for the tracks of ``queries`` (``track_id``) only."""
    cands = dense_rows(vectors)
    qrows = cands.join(queries.select(F.col("track_id").alias("item_id")).distinct(), "item_id", "left_semi")
    spec = SearchSpec(metric="euclidean", max_distance=max_distance, k=k)
    pairs = cross_join(qrows, qrows.count(), cands, cands.count(), spec, tile_rows)
    ranked = rank_pairs(pairs, k, descending=False)
    return ranked.select(F.col("item_id").alias("track_id"), "similar_id", F.col("score").alias("distance"), "rank")


def sparse_neighbors(
    postings: DataFrame,
    feature: str,
    dim: int,
    k: int = TOP_K,
    max_distance: float = MAX_DISTANCE,
    buckets: DataFrame | None = None,
) -> DataFrame:
    """``item_id, similar_id, distance, rank`` over sparse unit vectors in long form.

    ``distance = sqrt(2 - 2 cosine)``. With ``buckets`` (``item_id, buckets``) only pairs
    sharing a bucket are considered, which is the LSH join.
    """
    rows = sparse_rows(postings, feature)
    rows = cut_lineage(rows if buckets is None else rows.join(buckets, "item_id"))
    spec = SearchSpec(metric="unit_distance", max_distance=max_distance, k=k, dim=dim)
    if buckets is not None:
        pairs = lsh_self_join(rows, spec, compare_all=search_among)
    else:
        pairs = search_among(rows, rows.count(), spec)
    ranked = rank_pairs(pairs, k, descending=False)
    return ranked.select("item_id", "similar_id", F.col("score").alias("distance"), "rank")


def lsh_sparse_buckets(postings: DataFrame, feature: str, dirs: np.ndarray, bucket_length: float = BUCKET_LENGTH) -> DataFrame:
    """``item_id, buckets`` (one per table) of sparse unit vectors in long form."""
    return bucket_arrays(sparse_buckets(postings, feature, dirs, bucket_length))


def sparse_cosine_top(
    postings: DataFrame, feature: str, dim: int, k: int = TOP_K, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """``item_id, similar_id, cosine, rank``: each item's ``k`` most similar items with cosine above ``min_cosine``."""
    rows = cut_lineage(sparse_rows(postings, feature))
    spec = SearchSpec(metric="cosine", min_cosine=min_cosine, k=k, dim=dim)
    ranked = rank_pairs(search_among(rows, rows.count(), spec), k, descending=True)
    return ranked.select("item_id", "similar_id", F.col("score").alias("cosine"), "rank")


def label_pairs(pairs: DataFrame, keys: DataFrame, left: str = "item_id") -> DataFrame:
    """Attach ``artist, song`` of both sides from ``keys`` (``item_id, artist, song``)."""
    a = keys.select(F.col("item_id").alias(left), "artist", "song")
    b = keys.select(
        F.col("item_id").alias("similar_id"), F.col("artist").alias("similar_artist"), F.col("song").alias("similar_song")
    )
    return pairs.join(a, left).join(b, "similar_id")
