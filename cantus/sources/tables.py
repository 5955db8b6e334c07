"""Parquet scans and writes of the catalog, serving and request tables.

Each reader selects only the columns the jobs use, so Parquet column pruning applies, and
fails fast with a clear message when a table is missing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Number of latent dimensions in the saved vector table (columns f0..f99).
VECTOR_DIMS = 100

LYRICS_COLUMNS = ["track_id", "artist", "song", "link", "text"]
NEIGHBOR_COLUMNS = [
    "track_id",
    "artist",
    "song",
    "similar_id",
    "similar_artist",
    "similar_song",
    "distance",
    "rank",
]
REQUEST_COLUMNS = ["request_id", "requested_at", "received_at", "channel", "label", "artist", "song"]


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def _require(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"input table not found: {path}")


def read_parquet(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Scan a Parquet table, failing when it does not exist."""
    _require(spark, path)
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def read_lyrics(spark: SparkSession, folder: str) -> DataFrame:
    """Raw catalog rows: ``track_id, artist, song, link, text``."""
    return read_parquet(spark, table_path(folder, "lyrics"), LYRICS_COLUMNS)


def read_song_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Saved latent vectors in their wide form: keys plus ``f0..f99``."""
    return read_parquet(spark, table_path(folder, "song_vectors"))


def read_stored_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Saved neighbour lists of the sampled songs."""
    return read_parquet(spark, table_path(folder, "stored_neighbors"), NEIGHBOR_COLUMNS)


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The raw "more like this" request log."""
    return read_parquet(spark, table_path(folder, "song_requests"), REQUEST_COLUMNS)


def read_answer_log(spark: SparkSession, folder: str) -> DataFrame:
    """When the serving stream wrote each answer: ``request_id, batch_id, written_at``."""
    return read_parquet(spark, table_path(folder, "answer_log"), ["request_id", "batch_id", "written_at"])


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path``, replacing any earlier table, and return the written table.

    Reading the result back cuts the lineage: later steps scan the saved files instead of
    recomputing the plan, and every reader sees the same values.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def feature_columns(df: DataFrame) -> list[str]:
    """Names of the wide feature columns ``f<digits>``, in numeric order."""
    names = [c for c in df.columns if len(c) > 1 and c[0] == "f" and c[1:].isdigit()]
    return sorted(names, key=lambda c: int(c[1:]))


def assemble_vectors(df: DataFrame, keys: list[str] | None = None, out: str = "vector") -> DataFrame:
    """Gather the wide ``f<digits>`` columns into one ``array<float>`` column, in numeric order.

    Columns that merely start with ``f`` (``fade``, ``f1x``) are not features.
    """
    keys = keys if keys is not None else ["track_id", "artist", "song"]
    cols = feature_columns(df)
    return df.select(*keys, F.array(*[F.col(c).cast("float") for c in cols]).alias(out))


def widen_vectors(df: DataFrame, keys: list[str], vector: str = "vector", dims: int = VECTOR_DIMS) -> DataFrame:
    """The inverse of :func:`assemble_vectors`: keys beside ``f0..f{dims-1}`` float columns."""
    return df.select(*keys, *[F.col(vector)[i].cast("float").alias(f"f{i}") for i in range(dims)])
