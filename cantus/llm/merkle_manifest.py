"""Merkle manifest of a dataset: one root that vouches for every row, and a proof for each.

Each row is a leaf. Per source the leaves, in order of ``doc_id``, are joined in runs of three
until one digest is left, and these digests, in order of the source, are joined in the same way
to the root. Whoever holds a row, its proof and the root can tell that the row is unchanged.

All leaves of a block of a source stay in one sorted window. The first leaf of a node carries the
node's digest, so on every level the siblings of a node lie a fixed number of rows before and
after it: lag and lead columns fetch them, masked by the node's slot in its run and by the run's
length. A source of any size is many blocks, whose top digests are joined by the same step.

Defined results: null values have an encoding of their own; a null source is a source like any
other and comes first. Rows that repeat a ``doc_id`` are leaves of their own, in order of their
digests. A source with one row is its leaf. An empty table has no rows and no root. Columns other
than those of LEAF_COLUMNS are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cantus.config import cut_lineage
from cantus.operators.numbering import consecutive_positions

LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
#: Nodes that are joined to one.
RUN = 3
#: Levels that one window covers; a block has RUN ** LEVELS leaves.
LEVELS = 7


def leaf_digest(**changed: Column) -> Column:
    """Digest of a row's values, each with its length; ``changed`` values replace the columns of that name."""

    def encoded(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*(encoded(c) for c in LEAF_COLUMNS)), 256)


def _join_runs(rows: DataFrame, level: int, block: Window) -> DataFrame:
    """Add the siblings of each node of a level (``beside<level>``) and the nodes of the next one."""
    step, node = RUN**level, F.col(f"node{level}")
    nodes, index = F.ceil(F.col("size") / step), F.floor(F.col("place") / step)
    slot = index % RUN
    length = F.least(F.lit(RUN), nodes - index + slot)
    before = [F.when(slot >= k, F.lag(node, k * step).over(block)) for k in range(RUN - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead(node, k * step).over(block)) for k in range(1, RUN)]
    beside = F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))
    rows = rows.withColumn(f"beside{level}", F.when((F.col("place") % step == 0) & (nodes > 1), beside))
    parent = F.when(nodes > 1, F.sha2(F.concat(node, F.col(f"beside{level}.after")), 256)).otherwise(node)
    return rows.withColumn(f"node{level + 1}", F.when(F.col("place") % (RUN * step) == 0, parent))


def hash_trees(leaves: DataFrame, largest: int, levels: int = LEVELS) -> DataFrame:
    """Add each leaf's ``path`` of siblings, lowest level first, and the ``top`` digest of its tree.

    ``leaves`` has ``tree``, ``place`` (from 0 without gaps), ``size`` (leaves of the tree, at most
    ``largest``) and ``digest``.
    """
    while levels > 1 and RUN ** (levels - 1) >= largest:
        levels -= 1
    span = RUN**levels
    block = Window.partitionBy("tree", "block").orderBy("place")
    rows = leaves.withColumn("block", F.floor(F.col("place") / span)).withColumn("node0", F.col("digest"))
    for level in range(levels):
        rows = _join_runs(rows, level, block)
    # The node above a leaf on any level is carried by the last row up to the leaf that has one.
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    beside = [F.last(f"beside{k}", ignorenulls=True).over(so_far) for k in range(levels)]
    top = F.last(f"node{levels}", ignorenulls=True).over(so_far).alias("top")
    paths = rows.select(*leaves.columns, "block", F.array_compact(F.array(*beside)).alias("path"), top)
    if largest <= span:
        return paths.drop("block")
    tops = rows.filter(F.col("place") % span == 0).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / span).alias("size"), F.col(f"node{levels}").alias("digest")
    )
    upper = hash_trees(tops, -(-largest // span), levels).select("tree", F.col("place").alias("block"), F.col("path").alias("upper"), "top")
    joined = paths.drop("top").join(upper, ["tree", "block"])
    return joined.select(*leaves.columns, F.concat("path", "upper").alias("path"), "top")


def build_manifest(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Add ``subroot`` (of the row's source), ``root`` and ``path`` to rows with ``doc_id``, ``source`` and ``leaf``."""
    keyed = leaves.withColumn("order", F.struct("source", "doc_id", "leaf"))
    placed = consecutive_positions(keyed, "order").drop("order")
    sources = placed.groupBy(F.col("source").alias("of_source")).agg(F.min("position").alias("tree"), F.count("*").alias("size"))
    sources = consecutive_positions(sources, "tree", "source_place")
    totals = sources.agg(F.max("size"), F.count("*")).first()
    trees = placed.join(sources, F.col("source").eqNullSafe(F.col("of_source")))
    trees = trees.withColumn("place", F.col("position") - F.col("tree")).withColumn("digest", F.col("leaf"))
    rows = hash_trees(trees, totals[0] or 0, levels).withColumnRenamed("top", "subroot")
    tops = rows.filter("place = 0").select(
        F.lit(0).alias("tree"),
        (F.col("source_place") - 1).alias("place"),
        F.lit(totals[1]).alias("size"),
        F.col("subroot").alias("digest"),
        F.col("tree").alias("of_tree"),
    )
    upper = hash_trees(cut_lineage(tops), totals[1], levels).select("of_tree", F.col("path").alias("upper"), F.col("top").alias("root"))
    joined = rows.join(upper, F.col("tree") == F.col("of_tree"))
    return joined.select(*leaves.columns, "subroot", "root", F.concat("path", "upper").alias("path"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along its path of siblings."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def path_digest(path: Column) -> Column:
    """One digest for all siblings of a path, lowest level first and from left to right."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda beside: F.concat(beside["before"], beside["after"]))), 256)
