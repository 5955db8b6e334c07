"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits, found in BK-trees.

1. Every distinct fingerprint is cut into six blocks of bits. Two that differ in three bits at most agree
   in three blocks at least, so they meet in the group of those blocks, one of twenty such choices.
2. The fingerprints of a group form a BK-tree: a node's children hang on edges numbered by their Hamming
   distance to it. A search that is ``d`` bits away from a node follows the edges from ``d - 3`` to ``d + 3``
   only, which can't miss a fingerprint in reach. The trees of a task are searched together.
3. A group of any size is split into trees of bounded size, and each is sent to the tasks that search it.
   Only what connects the members of a group is passed on, never all its pairs.

Defined results: null, empty and blank texts have the fingerprint zero and are linked like others; with
fewer words than a shingle, the whole text is one. Repeated rows get equal results. A row without an id
takes the component of its fingerprint, which is empty if no other row has one. An empty table gives an
empty one. Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField
from xxhash import xxh64_intdigest

from cantus.config import cut_lineage
from cantus.llm.batches import read_table, with_text_columns
from cantus.llm.components import connected_components

SHINGLE_WORDS, SEED, RADIUS = 3, 42, 3
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: First bits of the blocks of a fingerprint, and the end of the last.
BLOCKS = [0, 11, 22, 33, 44, 54, 64]
#: Fingerprints of a tree, on average at most.
TREE_SIZE = 20_000
#: Rows that a task searches together, and pairs of a search and a node that it follows at once.
FOREST_SIZE, FRONTIER = 50_000, 2_000_000
#: Shingles whose bits are counted at once.
COUNTED = 1 << 16


def fingerprint(text: str) -> int:
    """The SimHash of a text: each bit as in most hashes of its shingles, repeats included."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    length = min(SHINGLE_WORDS, len(words))
    starts = np.concatenate([[0], ends[: len(words) - length] + 1]).tolist()
    ends = ends[length - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for k in range(0, len(starts), COUNTED):
        hashes = [xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts[k : k + COUNTED], ends[k : k + COUNTED], strict=True)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint``, a signed 64-bit integer, of every document."""

    def make() -> Callable[[list[str]], list]:
        return lambda texts: [pa.array([fingerprint(t) for t in texts], pa.int64())]

    return with_text_columns(docs, [StructField("fingerprint", LongType())], make, text, ["doc_id"])


class BKForest:
    """BK-trees of many groups of distinct fingerprints, in arrays.

    ``edges`` are numbered 65 * parent + distance in ascending order, and lead to ``children``.
    """

    def __init__(self, prints: np.ndarray, groups: np.ndarray) -> None:
        """``groups`` is the number of each fingerprint's tree, in ascending order from 0."""
        self.prints = prints
        self.roots = np.flatnonzero(np.diff(groups, prepend=-1))
        waiting = np.setdiff1d(np.arange(len(prints)), self.roots, assume_unique=True)
        above = self.roots[groups[waiting]]
        edges, children = [], []
        while len(waiting):
            edge = 65 * above + np.bitwise_count(prints[waiting] ^ prints[above])
            taken, first, of = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(taken)
            children.append(waiting[first])
            above = waiting[first][of]
            rest = above != waiting
            waiting, above = waiting[rest], above[rest]
        edges = np.concatenate([np.zeros(0, np.int64), *edges])
        order = np.argsort(edges)
        self.edges, self.children = edges[order], np.concatenate([np.zeros(0, np.int64), *children])[order]

    def near(self, prints: np.ndarray, trees: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a searched fingerprint and a node within RADIUS of it in its tree."""
        search, node = np.arange(len(prints)), self.roots[trees]
        while len(search):
            apart = np.bitwise_count(prints[search] ^ self.prints[node]).astype(np.int64)
            hit = apart <= RADIUS
            yield search[hit], node[hit]
            first = np.searchsorted(self.edges, 65 * node + np.maximum(apart - RADIUS, 1))
            count = np.searchsorted(self.edges, 65 * node + np.minimum(apart + RADIUS, 64), side="right") - first
            starts = np.repeat(first - np.cumsum(count) + count, count)
            search, node = np.repeat(search, count), self.children[starts + np.arange(len(starts))]


def merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Unite the groups of linked members; ``group`` names each member's group by its smallest member."""
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return group
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(group, np.maximum(x, y), np.minimum(x, y))
        while (group[group] != group).any():
            group = group[group]


def _link_trees(prints: np.ndarray, trees: np.ndarray, member: np.ndarray, seeking: np.ndarray) -> np.ndarray:
    """For each row the first one of its group, where searches and the members of their tree are linked."""
    nodes = np.flatnonzero(member)
    forest = BKForest(prints[nodes], trees[nodes])
    sizes = np.bincount(trees[nodes])
    searches = np.flatnonzero(seeking)
    begins = np.cumsum(sizes[trees[searches]]) // FRONTIER
    group = np.arange(len(prints))
    for part in np.split(searches, np.flatnonzero(np.diff(begins)) + 1):
        for search, node in forest.near(prints[part], trees[part]):
            group = merge(group, part[search], nodes[node])
    return group


def _near_links(rows: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` of ``rep`` ids among rows of equal ``choice``, ``bits`` and ``pair``."""

    def link(rows: pa.Table) -> pa.RecordBatch:
        choice, bits, pair, prints, rep, member, seeking = (c.to_numpy() for c in rows.columns)
        new = (np.diff(choice, prepend=-1) != 0) | (np.diff(bits, prepend=0) != 0) | (np.diff(pair, prepend=-1) != 0)
        new[:1] = True
        trees = np.cumsum(new) - 1
        both = np.bincount(trees, member) * np.bincount(trees, seeking) > 0
        use = both[trees]
        trees = np.unique(trees[use], return_inverse=True)[1]
        group = _link_trees(prints[use].view(np.uint64), trees, member[use], seeking[use])
        linked = group != np.arange(len(group))
        rep = rep[use]
        return pa.RecordBatch.from_arrays([pa.array(rep[linked]), pa.array(rep[group[linked]])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < FOREST_SIZE:
                continue
            rows = pa.Table.from_batches(held).combine_chunks()
            keys = np.stack([rows.column(k).to_numpy() for k in range(3)])
            stop = int(np.flatnonzero((keys != keys[:, -1:]).any(axis=0)).max(initial=-1)) + 1
            if stop:
                yield link(rows.slice(0, stop))
            held = rows.slice(stop).to_batches()
        if held:
            yield link(pa.Table.from_batches(held))

    keys = ["choice", "bits", "pair"]
    ordered = rows.repartition(*keys).sortWithinPartitions(*keys).select(*keys, "fingerprint", "rep", "member", "seeking")
    return ordered.mapInArrow(run, "a long, b long")


def link_fingerprints(prints: DataFrame, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``rep`` ids whose distinct ``fingerprint`` differ in RADIUS bits at most."""
    blocks = [sum(1 << k for k in range(a, b)) for a, b in zip(BLOCKS, BLOCKS[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(blocks, len(blocks) - RADIUS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.struct(F.lit(k).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(signed)))
    spread = prints.select("fingerprint", "rep", F.explode(keys).alias("key")).select("fingerprint", "rep", "key.*")
    groups = spread.groupBy("choice", "bits").count().filter("count > 1")
    trees = F.ceil(F.col("count") / tree_size)
    rows = spread.join(groups, ["choice", "bits"]).withColumn("trees", trees).withColumn("own", F.pmod(F.xxhash64("rep"), F.col("trees")))
    others = F.sequence(F.lit(0).cast("long"), F.col("trees") - 1)
    pairs = F.transform(others, lambda u: F.least("own", u) * F.col("trees") + F.greatest("own", u))
    rows = rows.withColumn("pair", F.explode(pairs))
    member, seeking = F.floor(F.col("pair") / F.col("trees")) == F.col("own"), F.col("pair") % F.col("trees") == F.col("own")
    return _near_links(rows.withColumn("member", member).withColumn("seeking", seeking))


def group_near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` in hexadecimal and ``component_id``, the smallest id reachable over links."""
    signed = cut_lineage(add_fingerprints(docs, text))
    prints = cut_lineage(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("rep")).filter("rep is not null"))
    groups = connected_components(link_fingerprints(prints))
    named = prints.join(groups, F.col("rep") == F.col("node"), "left")
    named = named.select(F.col("fingerprint").alias("of"), F.coalesce("component", "rep").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return signed.join(named, F.col("fingerprint") == F.col("of"), "left").select("doc_id", digits.alias("fingerprint"), "component_id")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return group_near_duplicates(read_table(spark, sf_dir, "documents", "doc_id", "text"))
