"""Groups of documents whose word n-gram sets overlap: an exact Jaccard self-join.

1. Every text becomes a set of shingle hashes. Equal sets are collapsed to one.
2. Similar sets share many of their smallest hashes. Sets that share too few of them with
   others of like size are done. Of the rest, those that share one of their rarest common hashes form
   clusters, so every link lies inside a cluster.
3. Chance links make some clusters grow faster than the corpus. Those with many members are divided
   again by all of their hashes: a set stays with others only if it shares one of its rarest, and leaves if
   too few are common at all.
4. Each cluster is joined with itself in prefix trees: sets are stored in one order, most
   frequent shingle first, and sets that begin alike share nodes. A search adds up the overlap
   node by node, once for all sets below, and leaves a subtree when its remaining length can't
   reach the similarity any more. A cluster too large for one task is split into blocks; after
   one round of blocks only the sets outside its largest component are still compared.

Only links that join two components matter, so copies are never expanded into pairs.

Defined results: null, empty and blank texts have no shingles and are linked with nothing; with
fewer words than a shingle, the whole text is one. Repeated rows are copies of each other. Rows
without an id are returned with an empty component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from cantus.config import cut_lineage
from cantus.llm.batches import read_table, send_if_small, slices, with_text_columns
from cantus.llm.components import connected_components
from cantus.llm.word_hashes import hash_words, mix, shingles

#: Shingles that a task holds per block of a cluster.
BLOCK_SHINGLES = 1_500_000
#: Members of a cluster, on average, that every one of its blocks holds to tie the blocks together.
PIVOTS = 8
#: Members from which a cluster is divided by all hashes of its sets.
MANY_MEMBERS = 1_000
#: Width of a band of sizes, in steps from a size to the largest similar one; one set in so many is in two bands.
BAND_STEPS = 8
#: Levels of the prefix trees.
LEVELS = 8


def sets_of(texts: list[str], length: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    words, sizes = hash_words(texts)
    ends = np.cumsum(sizes)
    return [np.unique(shingles(words[b - n : b], length)) for b, n in zip(ends.tolist(), sizes.tolist(), strict=True)]


def least_overlap(size: int, percent: int) -> int:
    """Shingles that a set of this size shares with any set similar to it."""
    return -(-size * percent // 100)


def shared_at_least(size: int) -> int:
    """Common hashes that the signatures of two similar sets of this size are sure to hold."""
    return max(1, size // 10)


def _signatures(length: int, percent: int) -> Callable[[], Callable[[list[str]], list]]:
    def compute(texts: list[str]) -> list:
        sets = sets_of(texts, length)
        sizes = [len(s) for s in sets]
        keys = [s.sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(mix(s)).tobytes() if len(s) else None for s in sets]
        cut = [n - least_overlap(n, percent) + shared_at_least(n) if n else 0 for n in sizes]
        stops = np.cumsum([0, *cut])
        flat = np.concatenate([np.zeros(0, np.uint64), *(s[:c] for s, c in zip(sets, cut, strict=True))])
        needed = [shared_at_least(least_overlap(n, percent)) for n in sizes]
        smallest = pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(flat.view(np.int64)))
        return [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), smallest, pa.array(needed, pa.int64())]

    return lambda: compute


def find_clusters(sets: DataFrame, percent: int) -> DataFrame:
    """Clusters of sets that may be similar: ``node`` and ``component``.

    ``sets`` has an id (``rep``), the number of shingles, the ``smallest`` hashes, and how many of
    them are ``needed`` in common with another set. Only sets of like size are compared: each
    belongs to the band of its size, and to the next one if a similar set may lie there.
    """
    band = BAND_STEPS * log(100 / percent)
    most = F.col("n_shingles") * (100.01 / percent)
    bands = F.sequence(F.floor(F.log("n_shingles") / band), F.floor(F.log(most) / band))
    banded = sets.select("rep", "needed", F.explode(bands).alias("band"), "smallest")
    # Rows are many, so they are short: a key stands for hash and band, and ``place`` for band and ``needed``,
    # as the two bands of a set follow each other. Keys that collide only add candidates.
    place = (2 * F.col("needed") + F.col("band") % 2).alias("place")
    single = banded.select("rep", place, "band", F.explode("smallest").alias("hash")).select("rep", "place", F.xxhash64("hash", "band").alias("key"))
    common = single.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    shared = single.join(common, "key").groupBy("rep", "place").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("own"))
    shared = shared.withColumn("needed", F.expr("place DIV 2")).filter(F.size("own") >= F.col("needed"))
    rarest = F.slice("own", 1, (F.size("own") - F.col("needed") + 1).cast("int"))
    keys = cut_lineage(shared.select("rep", F.explode(rarest["key"]).alias("key")))
    first = keys.groupBy("key").agg(F.min("rep").alias("first"))
    return connected_components(keys.join(first, "key").select(F.col("rep").alias("a"), F.col("first").alias("b")))


class PrefixTree:
    """Sets in a common order, cut into levels; sets that agree up to a level share its node."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(s) for s in sets])
        values, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(values), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(values))
        self.sets = [np.sort(r) for r in np.split(rank[place], np.cumsum(self.sizes)[:-1])]
        self.values = len(values)
        # Levels hold about equally many shingles, so the frequent ones, that many sets share, fill the first.
        mass = np.cumsum(np.sort(counts)[::-1])
        self.cuts = np.searchsorted(mass, mass[-1] * np.arange(1, LEVELS) / LEVELS).tolist() + [len(values)]
        self.levels = []
        node_of = np.zeros(len(sets), np.int64)
        stops = np.stack([np.searchsorted(s, [0, *self.cuts]) for s in self.sets])
        for level in range(LEVELS):
            names: dict[tuple[int, bytes], int] = {}
            parents, parts, own = [], [], np.empty(len(sets), np.int64)
            for i, s in enumerate(self.sets):
                part = s[stops[i, level] : stops[i, level + 1]]
                key = (int(node_of[i]), part.tobytes())
                if key not in names:
                    names[key] = len(parts)
                    parents.append(node_of[i])
                    parts.append(part)
                own[i] = names[key]
            widths = np.array([len(p) for p in parts])
            rest = self.sizes - stops[:, level + 1]
            longest, smallest = np.zeros(len(parts), np.int64), np.full(len(parts), self.values + 1)
            np.maximum.at(longest, own, rest)
            np.minimum.at(smallest, own, self.sizes)
            begins = np.cumsum(widths) - widths
            self.levels.append((np.array(parents), np.concatenate(parts), begins, widths, longest, smallest))
            node_of = own
        self.leaf_of = node_of

    def similar_to(self, i: int, percent: int) -> np.ndarray:
        """Members whose Jaccard similarity with member ``i`` is at least ``percent``."""
        member = np.zeros(self.values, np.int32)
        member[self.sets[i]] = 1
        size = len(self.sets[i])
        overlap = np.zeros(1, np.int64)  # of the nodes of the level above; negative where it was left
        for (parents, tokens, begins, widths, longest, smallest), cut in zip(self.levels, self.cuts, strict=True):
            above = overlap[parents]
            open_nodes = np.flatnonzero(above >= 0)
            wide = widths[open_nodes]
            at = np.repeat(begins[open_nodes] - np.cumsum(wide) + wide, wide) + np.arange(wide.sum())
            sums = np.concatenate([[0], np.cumsum(member[tokens[at]])])
            ends = np.cumsum(wide)
            found = above[open_nodes] + sums[ends] - sums[ends - wide]
            rest = np.minimum(longest[open_nodes], size - np.searchsorted(self.sets[i], cut))
            alive = (found + rest) * (100 + percent) >= percent * (size + smallest[open_nodes])
            overlap = np.full(len(parents), -1)
            overlap[open_nodes[alive]] = found[alive]
            if not alive.any():
                return np.zeros(0, np.int64)
        both = overlap[self.leaf_of]
        return np.flatnonzero((both >= 0) & (both * (100 + percent) >= percent * (size + self.sizes)))


def join_block(sets: list[np.ndarray], seeking: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect the components among ``sets``; each has a member that is ``seeking``.

    If all are seeking, a link is found from either end, so members of the largest component aren't searched.
    """
    tree = PrefixTree(sets)
    group, members = np.arange(len(sets)), np.ones(len(sets), np.int64)
    main, spared = 0, bool(seeking.all())
    links = []
    left = np.array(seeking, bool)
    while members[main] < len(sets) and (left & (group != main) if spared else left).any():
        for i in np.flatnonzero(left):
            if group[i] == main and (spared or members[main] == len(sets)):
                continue
            left[i] = False
            near = tree.similar_to(int(i), percent)
            own = group[i]
            found, first = np.unique(group[near], return_index=True)
            links += [(int(i), int(near[at])) for g, at in zip(found, first, strict=True) if g != own]
            joined = np.zeros(len(sets), bool)
            joined[[own, *found]] = True
            members[own] = members[joined].sum()
            group[joined[group]] = own
            if joined[main] or members[own] > members[main]:
                main = own
    return links


def _join_blocks(rows: DataFrame, percent: int) -> DataFrame:
    """Links inside each group of equal ``cluster``, ``x`` and ``y``."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node").sort_values("node")
        sets = [np.frombuffer(b, np.uint64) for b in group["hashes"]]
        nodes = group["node"].to_numpy()
        links = join_block(sets, group["seeking"].to_numpy(bool), percent)
        return pd.DataFrame([(nodes[i], nodes[j]) for i, j in links], columns=["a", "b"]).astype("int64")

    return rows.groupBy("cluster", "x", "y").applyInPandas(run, "a long, b long")


def _single_hashes(members: DataFrame) -> DataFrame:
    """One row per set and shingle: ``cluster``, ``node``, ``size`` and ``hash``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 3):
                sets = [np.frombuffer(b, np.int64) for b in part.column(3).to_pylist()]
                row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(row)) for c in part.columns[:3]), pa.array(np.concatenate(sets))], names=names)

    names = ["cluster", "node", "size", "hash"]
    return members.select("cluster", "node", "size", "hashes").mapInArrow(run, "cluster long, node long, size long, hash long")


def divide_clusters(members: DataFrame, percent: int, many: int = MANY_MEMBERS) -> DataFrame:
    """``members`` with clusters of ``many`` sets and more divided by all hashes; sets that can't have a link leave them.

    A set shares most of its hashes with any similar one, so it shares one of the few that are rarest in the cluster.
    """
    large = cut_lineage(members.groupBy("cluster").count().filter(F.col("count") >= many).select("cluster"))
    if large.isEmpty():
        return members
    single = _single_hashes(members.join(send_if_small(large), "cluster"))
    common = single.groupBy("cluster", "hash").agg(F.count("*").alias("n")).filter("n > 1")
    own = single.join(common, ["cluster", "hash"]).groupBy("cluster", "node", "size").agg(F.sort_array(F.collect_list(F.struct("n", "hash"))).alias("own"))
    spare = F.size("own") - F.ceil(F.col("size") * percent / 100)
    rarest = own.filter(spare >= 0).select("cluster", "node", F.explode(F.slice("own", 1, (spare + 1).cast("int"))["hash"]).alias("hash"))
    keys = cut_lineage(rarest)
    first = keys.groupBy("cluster", "hash").agg(F.min("node").alias("first"))
    parts = connected_components(keys.join(first, ["cluster", "hash"]).select(F.col("node").alias("a"), F.col("first").alias("b")))
    divided = members.join(parts, "node").select(F.col("component").alias("cluster"), "node", "size", "hashes")
    return cut_lineage(members.join(send_if_small(large), "cluster", "left_anti").select(*divided.columns).unionByName(divided))


def join_clusters(members: DataFrame, percent: int) -> DataFrame:
    """Links among ``members``: columns ``cluster``, ``node``, ``size`` and packed ``hashes``."""
    totals = members.groupBy("cluster").agg(F.sum("size").alias("total"), F.count("*").alias("count"))
    blocks = F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks")
    totals = totals.select(F.col("cluster").alias("of"), blocks, "count")
    spread = members.join(totals, F.col("cluster") == F.col("of"))
    spread = spread.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks").cast("long")).cast("int"))
    pivot = F.pmod(F.xxhash64("node", F.lit(1)), F.col("count")) < PIVOTS
    everywhere = F.when(pivot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    first = spread.select("cluster", "node", "hashes", F.lit(True).alias("seeking"), F.explode(everywhere).alias("x"), F.lit(0).alias("y"))
    links = cut_lineage(_join_blocks(first, percent))
    large = cut_lineage(spread.filter("blocks > 1").select("cluster", "node", "size", "block", "blocks"))
    if large.isEmpty():
        return links
    groups = connected_components(links).withColumnRenamed("node", "of_node")
    placed = large.join(groups, F.col("node") == F.col("of_node"), "left").withColumn("group", F.coalesce("component", "node"))
    counts = placed.groupBy("cluster", "group").count()
    main = counts.groupBy("cluster").agg(F.max_by("group", F.struct("count", "group")).alias("main"))
    outside = placed.join(main, "cluster").filter(F.col("group") != F.col("main")).select("cluster", "node", "size")
    chunks = outside.groupBy("cluster").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("chunks"))
    outside = outside.join(chunks, "cluster").select(F.col("node").alias("outsider"), F.pmod(F.hash("node"), F.col("chunks")).alias("chunk"))
    again = spread.join(chunks, "cluster").join(outside, F.col("node") == F.col("outsider"), "left")
    seeking = again.filter("outsider is not null").select(
        "cluster", "node", "hashes", F.lit(True).alias("seeking"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("x"), F.col("chunk").alias("y")
    )
    sought = again.select(
        "cluster", "node", "hashes", F.lit(False).alias("seeking"), F.col("block").alias("x"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("y")
    )
    return links.unionByName(_join_blocks(seeking.unionByName(sought), percent))


def join_similar(docs: DataFrame, length: int, percent: int, text: str = "text") -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Texts are linked when their sets of shingles of ``length`` words have a Jaccard similarity of
    at least ``percent``; a component is named after its smallest ``doc_id``.
    """
    fields = [StructField("n_shingles", LongType()), StructField("key", BinaryType())]
    fields += [StructField("smallest", ArrayType(LongType())), StructField("needed", LongType())]
    signed = cut_lineage(with_text_columns(docs, fields, _signatures(length, percent), text, ["doc_id"]))
    full = signed.filter("n_shingles > 0 and doc_id is not null")
    sets = cut_lineage(
        full.groupBy("n_shingles", "key").agg(F.min("doc_id").alias("rep"), F.first("smallest").alias("smallest"), F.first("needed").alias("needed"))
    )
    clusters = cut_lineage(find_clusters(sets, percent).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")))

    def pack() -> Callable[[list[str]], list]:
        def compute(texts: list[str]) -> list:
            found = sets_of(texts, length)
            return [pa.array([len(s) for s in found], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())]

        return compute

    chosen = docs.select("doc_id", F.col(f"`{text}`").alias("text")).join(send_if_small(clusters), "doc_id")
    packed = with_text_columns(chosen, [StructField("size", LongType()), StructField("hashes", BinaryType())], pack, keep=["cluster", "doc_id"])
    members = divide_clusters(cut_lineage(packed.withColumnRenamed("doc_id", "node")), percent)
    groups = connected_components(join_clusters(members, percent)).withColumnRenamed("node", "rep")
    named = sets.select("n_shingles", "key", "rep").join(groups, "rep", "left").select("key", F.col("n_shingles").alias("n"), F.coalesce("component", "rep").alias("component"))
    same = (signed["key"] == named["key"]) & (F.col("n_shingles") == F.col("n"))
    return signed.join(named, same, "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each component, columns as they are.

    Rows that repeat a ``doc_id`` stay or go together.
    """
    copies = cut_lineage(join_similar(docs, length, percent).filter("component_id <> doc_id").select("doc_id").distinct())
    return docs.join(send_if_small(copies), "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents whose three-word shingles are at least 90 % alike."""
    return join_similar(read_table(spark, sf_dir, "documents", "doc_id", "text"), 3, 90)
