"""Exactly-once table sinks for micro-batch streams.

Each micro-batch is written to its own ``batch_id=<n>`` folder with overwrite, so a batch
replayed after a restart replaces its own earlier output instead of adding to it. Together
with the query's checkpoint (offsets and de-duplication state) a restart neither loses nor
repeats rows.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cantus.config import output_path


def source_tag(spark: SparkSession, path: str) -> str:
    """A short tag of a source's qualified path, the same from any working directory."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    qualified = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()
    return hashlib.sha1(qualified.encode("utf-8")).hexdigest()[:10]


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``table/batch_id=<batch_id>``, replacing a replayed batch."""
    df.write.mode("overwrite").parquet(os.path.join(table, f"batch_id={batch_id}"))


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows appended so far to a batch-partitioned table (empty before the first batch)."""
    if not _exists(spark, table):
        return spark.createDataFrame([], schema + ", batch_id long")
    return spark.read.schema(schema + ", batch_id long").parquet(table)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def run_to_completion(
    stream: DataFrame,
    name: str,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Process everything available now through ``handle`` and stop.

    ``trigger(availableNow=True)`` consumes the backlog in bounded micro-batches; the
    same call resumes from the checkpoint after a restart.
    """
    query = (
        stream.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def locations(spark: SparkSession, name: str, source: str, checkpoint: str | None, out: str | None) -> tuple[str, str]:
    """``(checkpoint, output root)`` of stream ``name`` reading ``source``.

    The checkpoint lies beside the output unless it is given, so a new output folder starts
    the stream anew and an old one goes on where it stopped.
    """
    root = out or output_path(spark, f"streams/{name}-{source_tag(spark, source)}")
    return checkpoint or os.path.join(root, "_checkpoint"), root
