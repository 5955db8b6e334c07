"""Comparisons of all rows with all others in which rows are never copied to disk.

Rows are packed into tiles, each of them one binary value. A task holds one tile of searching rows and is
handed one tile after the other to compare it with; these are read where they lie. What is written grows
with the table and not with its square, and a search may use what it found in earlier tiles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cantus.config import cut_lineage

#: Tiles that one task reads at most.
TILES_READ = 100


class Search(Protocol):
    """A search for the rows of one tile; both methods return tables of results."""

    def compare(self, rows: pa.Table) -> pa.Table:
        """Compare with the rows of another tile."""

    def finish(self) -> pa.Table:
        """Results that are known only after the last tile."""


def pack_tiles(rows: DataFrame, n_tiles: int) -> DataFrame:
    """``number, tile``: the rows dealt evenly over ``n_tiles`` binary values, one in each partition."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if parts:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, parts[0].schema) as stream:
                stream.write_table(pa.Table.from_batches(parts))
            number = pa.array([TaskContext.get().partitionId()], pa.int32())
            yield pa.RecordBatch.from_arrays([number, pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["number", "tile"])

    return cut_lineage(rows.repartition(n_tiles).mapInArrow(pack, "number int, tile binary"))


def meet(seeking: DataFrame, n_seeking: int, sought: DataFrame, n_sought: int, start: Callable[[pa.Table], Search], schema: str) -> DataFrame:
    """Results of ``start(tile)`` for each of the ``n_seeking`` packed tiles, compared with the ``n_sought`` others.

    Where there are few searching tiles, several tasks share the tiles to compare one with.
    """
    cores = seeking.sparkSession.sparkContext.defaultParallelism
    shares = max(math.ceil(n_sought / TILES_READ), min(n_sought, math.ceil(2 * cores / n_seeking)))
    here = seeking.select("number", F.col("tile").alias("here")).hint("shuffle_replicate_nl")
    pairs = sought.coalesce(shares).select(F.col("tile").alias("there")).crossJoin(here)

    def read(tile: pa.Scalar) -> pa.Table:
        return pa.ipc.open_stream(tile.as_buffer()).read_all()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches: dict[int, Search] = {}
        for batch in batches:
            for there, number, own in zip(*batch.columns, strict=True):
                search = searches.get(number.as_py())
                if search is None:
                    search = searches[number.as_py()] = start(read(own))
                yield from search.compare(read(there)).to_batches()
        for search in searches.values():
            yield from search.finish().to_batches()

    return pairs.mapInArrow(run, schema)
