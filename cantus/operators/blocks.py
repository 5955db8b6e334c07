"""Exact similarity search by tile pairs.

An exact all-pairs search is quadratic by definition, and at the thresholds this library
serves (cosine above 0.395) neither prefix filtering nor the default LSH settings prune
much. So rows are packed into tiles of bounded size (:mod:`cantus.operators.meetings`), every tile
meets every other, and a task multiplies their blocks with BLAS. It emits only the pairs
that pass the threshold, or each row's top k over all tiles that the task has seen.

Vectors arrive either dense (``vector: array<float|double>``) or sparse (``idx: array<int>``,
``val: array<double>`` with the dimension given), and are densified only inside a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cantus.operators.meetings import meet, pack_tiles

#: Rows of a tile, and pairs scored at once.
TILE_ROWS, SCORED_AT_ONCE = 5_000, 65_536
#: Rows and columns of a block of products, which a core's own cache can hold.
BLOCK_ROWS, BLOCK_COLUMNS = 500, 1_000
#: Tiles that a row is sent to on average, per table, when buckets are scored one by one.
MAX_COPIES = 4
PAIR_SCHEMA = "item_id long, similar_id long, score double"


@dataclass(frozen=True)
class SearchSpec:
    """What one tile task computes.

    ``metric`` is ``"cosine"`` (score = dot product of unit vectors, larger is nearer),
    ``"unit_distance"`` (score = ``sqrt(2 - 2 * cosine)`` of unit vectors, smaller is nearer)
    or ``"euclidean"`` (score = distance computed from the vectors' differences, smaller
    is nearer). ``min_cosine`` / ``max_distance`` are strict bounds; ``k`` keeps each row's
    best ``k`` by the score rounded to 6 places, then ``similar_id``. With
    ``shared_bucket`` only pairs that share a bucket in at least one LSH table count;
    with ``exclude_same_key`` pairs whose ``key`` columns are equal are dropped.
    """

    metric: str = "cosine"
    min_cosine: float | None = None
    max_distance: float | None = None
    k: int | None = None
    shared_bucket: bool = False
    exclude_same_key: bool = False
    dim: int | None = None


def tile_count(n_rows: int, tile_rows: int) -> int:
    """Number of tiles so that no tile holds more than about ``tile_rows`` rows."""
    return max(1, math.ceil(n_rows / max(1, tile_rows)))


def _matrix(pdf: pd.DataFrame, spec: SearchSpec) -> np.ndarray:
    if "vector" in pdf.columns:
        if len(pdf) == 0:
            return np.zeros((0, spec.dim or 0))
        return np.stack([np.asarray(v, dtype=np.float64) for v in pdf["vector"]])
    m = np.zeros((len(pdf), spec.dim), dtype=np.float64)
    for r, (idx, val) in enumerate(zip(pdf["idx"], pdf["val"])):
        if idx is not None and len(idx):
            m[r, np.asarray(idx, dtype=np.int64)] = np.asarray(val, dtype=np.float64)
    return m


def _scores(a: np.ndarray, b: np.ndarray, spec: SearchSpec) -> np.ndarray:
    dots = a @ b.T
    if spec.metric == "cosine":
        return dots
    if spec.metric == "unit_distance":
        return np.sqrt(np.maximum(2.0 - 2.0 * dots, 0.0))
    na = np.einsum("ij,ij->i", a, a)
    nb = np.einsum("ij,ij->i", b, b)
    return np.sqrt(np.maximum(na[:, None] + nb[None, :] - 2.0 * dots, 0.0))


def _mask(scores: np.ndarray, spec: SearchSpec) -> np.ndarray:
    if spec.metric == "cosine":
        if spec.min_cosine is None:
            return np.ones(scores.shape, dtype=bool)
        return scores > spec.min_cosine
    if spec.max_distance is None:
        return np.ones(scores.shape, dtype=bool)
    if spec.metric == "unit_distance":
        return scores < spec.max_distance
    # The expansion |a|^2 + |b|^2 - 2ab is screened with a margin; kept pairs are then
    # recomputed from their differences and filtered exactly.
    return scores < spec.max_distance + 1e-6


def _exact_distances(a: np.ndarray, b: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    out = np.empty(len(rows), dtype=np.float64)
    step = 65536
    for s in range(0, len(rows), step):
        diff = a[rows[s : s + step]] - b[cols[s : s + step]]
        out[s : s + step] = np.sqrt(np.einsum("ij,ij->i", diff, diff))
    return out


def _pairs_from_block(
    ids_a: np.ndarray,
    ids_b: np.ndarray,
    mat_a: np.ndarray,
    mat_b: np.ndarray,
    allowed: np.ndarray,
    spec: SearchSpec,
    scores: np.ndarray | None = None,
) -> pd.DataFrame:
    """Pairs (row of A, row of B) that pass ``spec``; ``allowed`` masks pairs out beforehand.

    ``scores`` are those of the two blocks, if known already.
    """
    if len(ids_a) == 0 or len(ids_b) == 0:
        return pd.DataFrame({"item_id": [], "similar_id": [], "score": []})
    if scores is None:
        scores = _scores(mat_a, mat_b, spec)
    keep = allowed & _mask(scores, spec)
    if spec.k is not None:
        keep &= _near_best(scores, keep, spec)
    rows, cols = np.nonzero(keep)
    vals = scores[rows, cols]
    if spec.metric == "euclidean":
        vals = _exact_distances(mat_a, mat_b, rows, cols)
        if spec.max_distance is not None:
            ok = vals < spec.max_distance
            rows, cols, vals = rows[ok], cols[ok], vals[ok]
    if spec.k is not None:
        best = best_of_rows(rows, ids_b[cols], -vals if spec.metric == "cosine" else vals, spec.k)
        rows, cols, vals = rows[best], cols[best], vals[best]
    return pd.DataFrame({"item_id": ids_a[rows], "similar_id": ids_b[cols], "score": vals})


def _pairs_both_ways(
    ids_a: np.ndarray, ids_b: np.ndarray, mat_a: np.ndarray, mat_b: np.ndarray, allowed: np.ndarray, spec: SearchSpec
) -> pd.DataFrame:
    """Pairs between two blocks in both directions, from one product of the blocks."""
    scores = _scores(mat_a, mat_b, spec) if len(ids_a) and len(ids_b) else None
    forward = _pairs_from_block(ids_a, ids_b, mat_a, mat_b, allowed, spec, scores)
    backward = _pairs_from_block(ids_b, ids_a, mat_b, mat_a, allowed.T, spec, None if scores is None else scores.T)
    return pd.concat([forward, backward], ignore_index=True)


def _near_best(scores: np.ndarray, keep: np.ndarray, spec: SearchSpec) -> np.ndarray:
    """Mask of the kept columns that may be among each row's best ``k`` once scores are rounded."""
    if scores.shape[1] <= spec.k:
        return keep
    costs = np.where(keep, -scores if spec.metric == "cosine" else scores, np.inf)
    return costs <= np.partition(costs, spec.k - 1, axis=1)[:, spec.k - 1 : spec.k] + 2e-6


def best_of_rows(rows: np.ndarray, ids: np.ndarray, costs: np.ndarray, k: int) -> np.ndarray:
    """Places of each row's ``k`` pairs of least cost, rounded to 6 places, ties by id."""
    order = np.lexsort((ids, np.round(costs, 6), rows))
    starts = np.flatnonzero(np.diff(rows[order], prepend=-1))
    place = np.arange(len(rows)) - np.repeat(starts, np.diff(np.append(starts, len(rows))))
    return order[place < k]


def _buckets_shared(ba: np.ndarray, bb: np.ndarray) -> np.ndarray:
    shared = np.zeros((ba.shape[0], bb.shape[0]), dtype=bool)
    for t in range(ba.shape[1]):
        shared |= ba[:, t][:, None] == bb[:, t][None, :]
    return shared


def _aux(pdf: pd.DataFrame, spec: SearchSpec) -> dict:
    out = {}
    if spec.shared_bucket:
        out["buckets"] = (
            np.stack([np.asarray(b, dtype=np.int64) for b in pdf["buckets"]])
            if len(pdf)
            else np.zeros((0, 1), dtype=np.int64)
        )
    if spec.exclude_same_key:
        out["key"] = pdf["key"].to_numpy()
    return out


def _allowed(ids_a, ids_b, aux_a, aux_b, spec: SearchSpec) -> np.ndarray:
    allowed = ids_a[:, None] != ids_b[None, :]
    if spec.shared_bucket:
        allowed &= _buckets_shared(aux_a["buckets"], aux_b["buckets"])
    if spec.exclude_same_key:
        codes, _ = pd.factorize(np.concatenate([aux_a["key"], aux_b["key"]]))
        ca, cb = codes[: len(ids_a)], codes[len(ids_a) :]
        allowed &= ca[:, None] != cb[None, :]
    return allowed


def _payload_cols(df: DataFrame, spec: SearchSpec) -> list[str]:
    cols = ["item_id"] + (["vector"] if "vector" in df.columns else ["idx", "val"])
    if spec.shared_bucket:
        cols.append("buckets")
    if spec.exclude_same_key:
        cols.append("key")
    return cols


def list_values(table: pa.Table, column: str) -> np.ndarray:
    """The values of a list column, row after row."""
    return table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _tile_matrix(table: pa.Table, spec: SearchSpec) -> np.ndarray:
    if "vector" in table.column_names:
        return list_values(table, "vector").reshape(len(table), -1).astype(np.float64)
    m = np.zeros((len(table), spec.dim))
    sizes = table.column("idx").combine_chunks().value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    m[np.repeat(np.arange(len(table)), sizes), list_values(table, "idx")] = list_values(table, "val")
    return m


class Tile:
    """Rows of a tile with finite vectors, and what decides whether two of them may be paired."""

    def __init__(self, table: pa.Table, spec: SearchSpec) -> None:
        vectors = _tile_matrix(table, spec)
        finite = np.isfinite(vectors).all(axis=1)
        self.vectors = vectors[finite]
        self.ids = table.column("item_id").to_numpy()[finite]
        self.norms = np.sqrt(np.einsum("ij,ij->i", self.vectors, self.vectors))
        self.buckets = list_values(table, "buckets").reshape(len(table), -1)[finite] if spec.shared_bucket else None
        self.keys = np.array(table.column("key").to_pylist(), object)[finite] if spec.exclude_same_key else None


class BlockSearch:
    """The pairs of a tile's rows with those of others that pass ``spec``.

    Blocks are multiplied in single precision. Products that may be enough for a pair are worked out again in
    double precision. With ``k``, a row's k-th best pair so far is the least that another one must reach.
    """

    def __init__(self, table: pa.Table, spec: SearchSpec) -> None:
        self.spec, self.own = spec, Tile(table, spec)
        n = len(self.own.ids)
        self.narrow = self.own.vectors.astype(np.float32)
        if spec.metric == "euclidean":  # meets the last coordinate that compare() adds
            self.narrow = np.c_[self.narrow, np.ones(n, np.float32)]
        limit = spec.min_cosine if spec.metric == "cosine" else spec.max_distance
        self.least = np.full(n, -np.inf) if limit is None else self._product(np.arange(n), np.full(n, float(limit)))
        self.best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))

    def _product(self, rows: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """The product of blocks that stands for a score of these rows."""
        if self.spec.metric == "cosine":
            return scores
        if self.spec.metric == "unit_distance":
            return 1.0 - scores**2 / 2.0
        return (self.own.norms[rows] ** 2 - scores**2) / 2.0

    def _score(self, other: Tile, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
        out = np.empty(len(rows))
        for s in range(0, len(rows), SCORED_AT_ONCE):
            a, b = self.own.vectors[rows[s : s + SCORED_AT_ONCE]], other.vectors[cols[s : s + SCORED_AT_ONCE]]
            if self.spec.metric == "euclidean":
                out[s : s + SCORED_AT_ONCE] = np.sqrt(np.einsum("ij,ij->i", a - b, a - b))
            else:
                out[s : s + SCORED_AT_ONCE] = np.einsum("ij,ij->i", a, b)
        return np.sqrt(np.maximum(2.0 - 2.0 * out, 0.0)) if self.spec.metric == "unit_distance" else out

    def _pairs(self, other: Tile, rows: np.ndarray, cols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Those of these pairs that pass, as row, id of the other row, and score."""
        spec, own = self.spec, self.own
        ok = own.ids[rows] != other.ids[cols]
        if spec.shared_bucket:
            ok &= (own.buckets[rows] == other.buckets[cols]).any(axis=1)
        if spec.exclude_same_key:
            ok &= own.keys[rows] != other.keys[cols]
        rows, cols = rows[ok], cols[ok]
        scores = self._score(other, rows, cols)
        if spec.metric == "cosine":
            ok = scores > (-np.inf if spec.min_cosine is None else spec.min_cosine)
        else:
            ok = scores < (np.inf if spec.max_distance is None else spec.max_distance)
        return rows[ok], other.ids[cols[ok]], scores[ok]

    def _keep_best(self, found: tuple[np.ndarray, np.ndarray, np.ndarray]) -> None:
        """Take in new pairs; only the rows that have some are sorted again."""
        again = np.zeros(len(self.own.ids), bool)
        again[found[0]] = True
        again = again[self.best[0]]
        rows, ids, scores = (np.concatenate([b[again], f]) for b, f in zip(self.best, found, strict=True))
        best = best_of_rows(rows, ids, -scores if self.spec.metric == "cosine" else scores, self.spec.k)
        rows, ids, scores = rows[best], ids[best], scores[best]
        self.best = tuple(np.concatenate([b[~again], x]) for b, x in zip(self.best, (rows, ids, scores), strict=True))
        last = np.flatnonzero(np.diff(rows, append=-1))
        full = last[np.diff(last, prepend=-1) == self.spec.k]
        self.least[rows[full]] = np.maximum(self.least[rows[full]], self._product(rows[full], scores[full]))

    def _table(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.Table:
        return pa.table({"item_id": self.own.ids[rows], "similar_id": ids, "score": scores})

    def _near(self, block: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and columns of the products with this block that reach the row's least."""
        products = np.empty((BLOCK_ROWS, len(block)), np.float32)
        rows, cols = [], []
        for start in range(0, len(self.narrow), BLOCK_ROWS):
            own = self.narrow[start : start + BLOCK_ROWS]
            now = np.matmul(own, block.T, out=products[: len(own)])
            some = np.flatnonzero(now.max(axis=1) >= least[start : start + BLOCK_ROWS])
            at, found = np.nonzero(now[some] >= least[start + some, None])
            rows.append(start + some[at])
            cols.append(found)
        return np.concatenate(rows), np.concatenate(cols)

    def compare(self, rows: pa.Table) -> pa.Table:
        """Pairs with the rows of another tile; none yet if the best are sought."""
        other = Tile(rows, self.spec)
        narrow = other.vectors.astype(np.float32)
        widest = other.norms.max(initial=0.0)
        # Rounding of products in single precision, and of scores to 6 places.
        slack = 1.2e-7 * (narrow.shape[1] + 10) * (self.own.norms + widest) ** 2 + 2e-6 * (1.0 + self.own.norms + widest)
        if self.spec.metric == "euclidean":
            narrow = np.c_[narrow, (-(other.norms**2) / 2.0).astype(np.float32)]
        results, start = [], 0
        # Without any bound yet, few columns are enough to find one.
        width = BLOCK_COLUMNS if self.spec.k is None or np.isfinite(self.least).all() else 4 * self.spec.k
        while start < len(narrow) and len(self.narrow):
            at, cols = self._near(narrow[start : start + width], (self.least - slack).astype(np.float32))
            found = self._pairs(other, at, cols + start)
            if self.spec.k is None:
                results.append(self._table(*found))
            elif len(found[0]):
                self._keep_best(found)
            start, width = start + width, min(4 * width, BLOCK_COLUMNS)
        return pa.concat_tables([self._table(*(x[:0] for x in self.best)), *results])

    def finish(self) -> pa.Table:
        """The best pairs of each row."""
        return self._table(*self.best)


def self_join(rows: DataFrame, n_rows: int, spec: SearchSpec, tile_rows: int = TILE_ROWS) -> DataFrame:
    """All ordered pairs of different rows of ``rows`` that pass ``spec``: ``item_id, similar_id, score``."""
    n_tiles = tile_count(n_rows, tile_rows)
    tiles = pack_tiles(rows.select(*_payload_cols(rows, spec)), n_tiles)
    return meet(tiles, n_tiles, tiles, n_tiles, lambda table: BlockSearch(table, spec), PAIR_SCHEMA)


def bucketed_self_join(rows: DataFrame, spec: SearchSpec, tile_rows: int = 1000) -> DataFrame:
    """LSH self-join that only scores rows sharing a bucket: ``item_id, similar_id, score``.

    ``rows`` carries ``buckets`` (one per table). For each table, every bucket is split
    into tiles of at most about ``tile_rows`` rows (so a bucket holding a third of all rows
    becomes many bounded groups), and each tile pair of a bucket is one group. A pair is
    emitted only in the first table where its rows share a bucket, so it appears once.
    Work grows with the sum of squared bucket sizes instead of the square of the catalog.
    """
    cols = _payload_cols(rows, replace(spec, shared_bucket=True))
    per_table = rows.select(*cols).select(
        "*", F.posexplode(F.col("buckets")).alias("_table", "_bucket")
    )
    sizes = per_table.groupBy("_table", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    tiles = sizes.select("_table", "_bucket", F.greatest(F.lit(1), F.ceil(F.col("_n") / tile_rows)).cast("long").alias("_t"))
    keyed = per_table.join(tiles, ["_table", "_bucket"]).withColumn(
        "_tile", F.pmod(F.xxhash64("item_id"), F.col("_t"))
    )
    pair_ids = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("_t") - 1),
        lambda u: F.least(F.col("_tile"), u) * F.col("_t") + F.greatest(F.col("_tile"), u),
    )
    replicated = keyed.withColumn("_pair", F.explode(F.array_distinct(pair_ids)))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        n_t = int(pdf["_t"].iloc[0])
        table = int(pdf["_table"].iloc[0])
        ta, tb = divmod(int(pdf["_pair"].iloc[0]), n_t)
        sides = []
        for t in (ta, tb):
            side = pdf[pdf["_tile"] == t].reset_index(drop=True)
            sides.append((side["item_id"].to_numpy(dtype=np.int64), _matrix(side, spec), _aux(side, replace(spec, shared_bucket=True))))
        (ids_a, mat_a, aux_a), (ids_b, mat_b, aux_b) = sides

        def allowed(ia, ib, xa, xb):
            ok = ia[:, None] != ib[None, :]
            for t in range(table):
                ok &= xa["buckets"][:, t][:, None] != xb["buckets"][:, t][None, :]
            return ok

        if ta == tb:
            return _pairs_from_block(ids_a, ids_a, mat_a, mat_a, allowed(ids_a, ids_a, aux_a, aux_a), spec)
        return _pairs_both_ways(ids_a, ids_b, mat_a, mat_b, allowed(ids_a, ids_b, aux_a, aux_b), spec)

    return replicated.groupBy("_table", "_bucket", "_pair").applyInPandas(run, PAIR_SCHEMA)


def lsh_self_join(
    rows: DataFrame, spec: SearchSpec, tile_rows: int = 1000, compare_all: Callable[[DataFrame, int, SearchSpec], DataFrame] | None = None
) -> DataFrame:
    """LSH self-join choosing the cheaper of two plans with identical results.

    The bucket sizes (one small aggregate) give the work of scoring bucket by bucket,
    the sum of squared bucket sizes over all tables. When wide buckets make that larger
    than scoring every pair once, or rows would be sent to many tiles of their buckets, a search among
    all rows with a shared-bucket mask is used instead: ``compare_all``, by default the tile grid.
    """
    sizes = rows.select(F.posexplode("buckets").alias("_table", "_bucket")).groupBy("_table", "_bucket").count()
    copies = F.sum(F.col("count") * F.ceil(F.col("count") / tile_rows))
    stats = sizes.agg(F.sum(F.col("count") * F.col("count")).alias("work"), F.sum("count").alias("rows"), copies.alias("copies")).collect()[0]
    n_tables = rows.select(F.size("buckets").alias("n")).limit(1).collect()
    n_rows = int(stats["rows"] or 0) // max(1, int(n_tables[0]["n"]) if n_tables else 1)
    bucket_work = float(stats["work"] or 0)
    if bucket_work <= n_rows * float(n_rows) / 2 and (stats["copies"] or 0) <= MAX_COPIES * (stats["rows"] or 0):
        return bucketed_self_join(rows, spec, tile_rows)
    masked = replace(spec, shared_bucket=True)
    return compare_all(rows, n_rows, masked) if compare_all else self_join(rows, n_rows, masked)


def cross_join(
    queries: DataFrame, n_queries: int, candidates: DataFrame, n_candidates: int, spec: SearchSpec, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Pairs (query row, candidate row) that pass ``spec``; rows with the same ``item_id`` are never paired."""
    cols = _payload_cols(candidates, spec)
    sizes = tile_count(n_queries, tile_rows), tile_count(n_candidates, tile_rows)
    seeking, sought = (pack_tiles(rows.select(*cols), n) for rows, n in zip((queries, candidates), sizes, strict=True))
    return meet(seeking, sizes[0], sought, sizes[1], lambda table: BlockSearch(table, spec), PAIR_SCHEMA)


def rank_pairs(pairs: DataFrame, k: int, descending: bool, key: str = "item_id") -> DataFrame:
    """Rank each item's pairs by score rounded to 6 places, then ``similar_id``; keep ranks 1..k.

    The window runs after every task has cut its own candidates to ``k`` per row, so each
    item's window holds at most ``k`` rows per task.
    """
    from pyspark.sql import Window

    rounded = F.round(F.col("score"), 6)
    order = [rounded.desc() if descending else rounded.asc(), F.col("similar_id").asc()]
    w = Window.partitionBy(key).orderBy(*order)
    return pairs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def sparse_rows(postings: DataFrame, feature: str, key: str = "item_id") -> DataFrame:
    """Long-form ``key, feature, weight`` rows to one sparse row per item: ``item_id, idx, val``."""
    grouped = postings.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(F.col(feature).alias("i"), F.col("weight").alias("w")))).alias("_e"))
    return grouped.select(
        F.col(key).alias("item_id"),
        F.col("_e.i").cast("array<int>").alias("idx"),
        F.col("_e.w").cast("array<double>").alias("val"),
    )
