"""Arrow-batch helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Text bytes handled at once inside a task, so that memory stays bounded for any row size mix.
SLICE_BYTES = 2_000_000
#: Rows handled at once, so that very short texts don't add up either.
SLICE_ROWS = 5_000
#: Rows of a few numbers each that may be sent to every task.
SMALL_TABLE = 2_000_000


def read_table(spark: SparkSession, sf_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of the table ``name`` in the folder."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet").select(*columns)


def free_name(df: DataFrame, stem: str) -> str:
    """A column name starting with ``stem`` that ``df`` doesn't use yet, in any letter case."""
    used = {c.lower() for c in df.columns}
    name = stem
    while name.lower() in used:
        name += "_"
    return name


def send_if_small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if it has SMALL_TABLE rows at most; a larger one is joined by a shuffle.

    It is counted here, so it should be materialised. Joined that way, large rows stay where they are.
    """
    return F.broadcast(df) if df.limit(SMALL_TABLE + 1).count() <= SMALL_TABLE else df


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of SLICE_ROWS at most, whose ``column`` holds about SLICE_BYTES at most."""
    start = size = 0
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    for i, n in enumerate(lengths):
        if i > start and (size + n > SLICE_BYTES or i - start == SLICE_ROWS):
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if len(lengths) > start:
        yield batch.slice(start)


def with_text_columns(
    df: DataFrame,
    fields: list[StructField],
    make: Callable[[], Callable[[list[str]], list]],
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add columns computed from the texts of ``df``, a slice of rows at a time.

    ``make()`` runs once per task and returns a function from a list of texts (null as the
    empty string) to one Arrow array per field. ``keep`` names the columns of ``df`` to
    return, all by default; only they and the text travel to Python. A new column takes the
    place of one that has its name.
    """
    new = {f.name.lower() for f in fields}
    keep = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    columns = [F.col(f"`{c}`") for c in keep]
    place = keep.index(text) if text in keep else len(keep)
    if place == len(keep):
        columns.append(F.col(f"`{text}`"))
    source = df.select(*columns)
    out = StructType([*source.schema.fields[: len(keep)], *fields])
    names, kept = out.names, len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, place):
                texts = [t or "" for t in part.column(place).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:kept], *compute(texts)], names=names)

    return source.mapInArrow(run, out)
