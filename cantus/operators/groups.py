"""Groups of vectors around common directions: k-means by cosine, one pass over the table per round.

Only the centres travel: ``k`` vectors to every task and ``k`` sums back. A round moves each centre to the
mean direction of its members; the search ends when hardly a member would rather be elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cantus.config import cut_lineage

#: Share of members that may be nearer to another centre at the end, and rounds at most.
UNSETTLED, ROUNDS = 0.004, 200
#: Vectors, for each group, among which the first centres are chosen.
SAMPLE_PER_GROUP = 40


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-300)


def first_centres(sample: np.ndarray, k: int, seed: int) -> np.ndarray:
    """``k`` of the sampled vectors that lie apart: each is drawn by its distance to those before it."""
    rng = np.random.default_rng(seed)
    chosen = [int(rng.integers(len(sample)))]
    apart = 1 - sample @ sample[chosen[0]]
    while len(chosen) < k:
        weights = np.where(apart > 1e-9, apart, 0)
        if not weights.sum():
            break
        chosen.append(int(rng.choice(len(sample), p=weights / weights.sum())))
        apart = np.minimum(apart, 1 - sample @ sample[chosen[-1]])
    return sample[chosen]


def _totals(rows: DataFrame, centres: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Sum and number of each centre's members, and how many had another one among the centres ``before``."""
    k, dims = centres.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, moved = np.zeros((k, dims + 1)), 0
        for batch in batches:
            x = np.stack(batch["vector"]).astype(np.float64) if len(batch) else np.zeros((0, dims))
            own = (x @ centres.T).argmax(axis=1)
            np.add.at(sums, own, np.hstack([x, np.ones((len(x), 1))]))
            moved += int((own != (x @ before.T).argmax(axis=1)).sum())
        at = np.flatnonzero(sums.ravel())
        yield pd.DataFrame({"cell": np.append(at, -1), "value": np.append(sums.ravel()[at], moved)})

    cells = rows.select("vector").mapInPandas(add_up, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    totals = np.zeros(k * (dims + 1) + 1)
    for cell, value in cells:
        totals[cell] = value
    sums = totals[:-1].reshape(k, dims + 1)
    return sums[:, :-1], sums[:, -1], int(totals[-1])


def _place(rows: DataFrame, centres: np.ndarray, means: np.ndarray) -> DataFrame:
    """``rows`` with the ``centre`` nearest to each vector and its ``cosine`` with the mean of that group."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = _unit(np.stack(batch["vector"]).astype(np.float64))
                own = (x @ centres.T).argmax(axis=1)
                yield batch.assign(centre=own, cosine=np.einsum("ij,ij->i", x, means[own]))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    return rows.mapInPandas(place, f"{fields}, centre int, cosine double")


def group_vectors(vectors: DataFrame, k: int = 50, seed: int = 42) -> DataFrame:
    """``item_id, centre, cosine`` of every row (``item_id``, non-zero ``vector``), in ``k`` groups, none of them empty.

    With fewer distinct vectors than ``k``, each is a group. Equal vectors share a group. The sample for the first
    centres is drawn by a seeded hash of the ids.
    """
    rows = cut_lineage(vectors.select("item_id", "vector"))
    drawn = rows.orderBy(F.xxhash64("item_id", F.lit(seed))).limit(SAMPLE_PER_GROUP * k)
    distinct = rows.select("vector").distinct().limit(k + 1).collect()
    if not distinct:
        return rows.select("item_id", F.lit(0).alias("centre"), F.lit(1.0).alias("cosine"))
    few = len(distinct) <= k
    sample = distinct if few else drawn.select("vector").collect()
    sample = _unit(np.array([r.vector for r in sample], dtype=np.float64))
    centres = before = sample if few else first_centres(sample, k, seed)
    k = min(k, len(distinct))
    n = rows.count()
    for _ in range(ROUNDS):
        sums, sizes, moved = _totals(rows, centres, before)
        if before is not centres and moved <= UNSETTLED * n:
            break
        means = _unit(sums)[sizes > 0]
        missing = k - len(means)
        if missing:  # the vectors least like their centre found new groups
            far = _place(rows, centres, _unit(sums)).groupBy("vector").agg(F.min("cosine").alias("cosine"))
            far = far.orderBy("cosine", "vector").limit(missing).collect()
            before = centres = np.vstack([means, _unit(np.array([r.vector for r in far], dtype=np.float64))])
            continue
        before, centres = centres, means
    return _place(rows, before, centres).select("item_id", "centre", "cosine")
