"""Consecutive 1-based positions over a globally sorted table, without a single-partition window.

The table is range-partitioned and sorted once; each row's position is the number of rows
in earlier partitions plus its index inside its own partition. Only the per-partition row
counts (one row per partition) reach a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cantus.config import cut_lineage

_INDEX_BITS = 33


def consecutive_positions(df: DataFrame, order_col: str, out: str = "position") -> DataFrame:
    """``df`` with ``out`` = 1, 2, 3, ... in ascending order of the unique column ``order_col``."""
    ordered = df.orderBy(order_col).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    ordered = cut_lineage(ordered)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    local = F.col("_mono").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .select(*df.columns, (F.col("_offset") + local + 1).cast("bigint").alias(out))
    )
