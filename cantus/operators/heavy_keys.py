"""Joins that stay even when a few keys hold a large share of the rows.

A frequent-items sketch finds the keys that hold more than one task's share. Only their rows are dealt
over several tasks, and only their partners are repeated; all other keys are joined as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is heavy once it holds more than one in so many rows; there are no more heavy keys than that.
SHARES = 200
#: Keys that the sketch follows. Its error is a small part of a share.
TRACKED = 20_000
#: Rows of one key that a task joins without trouble; a key with fewer is never heavy.
LIGHT_ROWS = 100_000


def heavy_keys(rows: DataFrame, on: list[str], shares: int = SHARES, light_rows: int = LIGHT_ROWS) -> DataFrame:
    """``key_hash, parts``: the heavy keys of ``rows`` and over how many tasks each is to be dealt.

    Null keys count as one key. The result has at most ``shares`` rows and is held by the caller's session.
    """
    hashed = rows.select(F.xxhash64(*on).alias("key_hash"))
    sketch = hashed.agg(F.expr(f"approx_top_k(key_hash, {shares}, {TRACKED})").alias("top"), F.count(F.lit(1)).alias("total"))
    parts = F.ceil(F.col("key.count") * shares / F.col("total")).cast("int")
    found = (
        sketch.select("total", F.explode("top").alias("key"))
        .where(F.col("key.count") > light_rows)
        .select(F.col("key.item").alias("key_hash"), parts.alias("parts"))
        .where("parts > 1")
    )
    return rows.sparkSession.createDataFrame(found.collect(), "key_hash long, parts int")


def join_evenly(rows: DataFrame, partners: DataFrame, on: list[str], deal_by: str, heavy: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``partners`` on ``on`` (``how``: ``inner`` or ``left``), heavy keys dealt over several tasks.

    ``deal_by`` is a column of ``rows`` that differs between the rows of a key. ``heavy`` comes from
    :func:`heavy_keys`; which keys it holds changes where rows are joined, never the result. The
    columns of ``on`` have equal types on both sides.
    """
    if heavy.isEmpty():
        return rows.join(partners, on, how)
    parts = F.coalesce("_parts", F.lit(1))

    def with_parts(df: DataFrame) -> DataFrame:
        known = F.broadcast(heavy.toDF("_key_hash", "_parts"))  # at most SHARES rows
        return df.join(known, F.xxhash64(*(df[c] for c in on)) == F.col("_key_hash"), "left")

    dealt = with_parts(rows).withColumn("_part", F.pmod(F.xxhash64(deal_by), parts.cast("long")).cast("int"))
    repeated = with_parts(partners).withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1)))
    drop = ["_key_hash", "_parts"]
    return dealt.drop(*drop).join(repeated.drop(*drop), [*on, "_part"], how).drop("_part")
