"""Streaming jobs: catalog ingestion, hashed features, request serving and hourly counts.

Sources are Parquet folders (or files) read with ``readStream``; each job processes what
is available and stops, and resumes from its checkpoint when run again. Results are
read back from the sink tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cantus.config import cut_lineage
from cantus.functions.text import MAX_CHARS, clean_text
from cantus.operators import hashed
from cantus.operators.hashed import NUM_FEATURES
from cantus.operators.items import drop_incomplete, is_complete
from cantus.operators.requests import answer_index
from cantus.operators.serving import SongIndex
from cantus.sources.tables import read_song_vectors, read_stored_neighbors, table_path, write_parquet
from cantus.streaming.sinks import locations, read_batches, run_to_completion, write_batch

LYRICS_SCHEMA = "track_id bigint, artist string, song string, link string, text string"
REQUESTS_SCHEMA = (
    "request_id bigint, requested_at timestamp, received_at timestamp, channel string, "
    "label string, artist string, song string"
)
ITEMS_SCHEMA = "item_id bigint, artist string, song string, text string"
COUNTS_SCHEMA = "item_id bigint, slot int, count bigint"
RECS_SCHEMA = (
    "request_id bigint, channel string, artist string, song string, origin string, item_id bigint, "
    "similar_id bigint, similar_artist string, similar_song string, distance double, rank int, "
    "cosine double, match_pct int"
)
UNRESOLVED_SCHEMA = "request_id bigint, channel string, reason string"
HOURLY_SCHEMA = "window_start timestamp, channel string, requests bigint"


def _read_stream(spark: SparkSession, source: str, schema: str, max_files: int | None) -> DataFrame:
    """Stream the Parquet files of folder ``source``; a single file streams through its folder and name."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if source.endswith(".parquet") and os.path.isfile(source):
        return reader.option("pathGlobFilter", os.path.basename(source)).parquet(os.path.dirname(source))
    return reader.parquet(source)


def _new_tracks(stream: DataFrame) -> DataFrame:
    """Rows whose ``track_id`` has not been seen before in the stream (state keeps every id)."""
    return stream.dropDuplicates(["track_id"])


def ingest_catalog_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str | None = None,
    out: str | None = None,
    max_chars: int | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Ingest catalog deliveries into the cleaned item table; incomplete rows go to quarantine.

    Returns the item table ``item_id, artist, song, text``.
    """
    ckpt, root = locations(spark, "ingest_catalog", source, checkpoint, out)
    items_t, quarantine_t = os.path.join(root, "items"), os.path.join(root, "quarantine")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        items = batch.where("complete").select(
            F.col("track_id").alias("item_id"), "artist", "song", clean_text(F.col("text"), max_chars).alias("text")
        )
        write_batch(items, items_t, batch_id)
        write_batch(batch.where("not complete").drop("complete"), quarantine_t, batch_id)
        batch.unpersist()

    # A track first delivered with gaps is still taken in once it arrives complete.
    stream = _read_stream(spark, source, LYRICS_SCHEMA, max_files).withColumn("complete", is_complete())
    stream = stream.dropDuplicates(["track_id", "complete"])
    run_to_completion(stream, f"ingest_catalog_{os.path.basename(root)}", handle, ckpt)
    return read_batches(spark, items_t, ITEMS_SCHEMA).drop("batch_id")


def hashed_tf_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str | None = None,
    out: str | None = None,
    num_features: int = NUM_FEATURES,
    max_chars: int | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Featurise newly arriving complete tracks into hashed term counts (no fitted state needed).

    Returns ``item_id, slot, count``.
    """
    ckpt, root = locations(spark, "hashed_tf", source, checkpoint, out)
    counts_t = os.path.join(root, "counts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        items = drop_incomplete(batch).select(
            F.col("track_id").alias("item_id"), clean_text(F.col("text"), max_chars).alias("text")
        )
        write_batch(hashed.hashed_tf(items, num_features), counts_t, batch_id)

    complete = drop_incomplete(_read_stream(spark, source, LYRICS_SCHEMA, max_files))
    run_to_completion(_new_tracks(complete), f"hashed_tf_{os.path.basename(root)}", handle, ckpt)
    return read_batches(spark, counts_t, COUNTS_SCHEMA).drop("batch_id")


def recommend_requests_stream(
    spark: SparkSession,
    source: str,
    tables_dir: str,
    checkpoint: str | None = None,
    out: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Serve the request log as a stream: each request id answered once, stored or live.

    ``tables_dir`` holds the saved ``song_vectors`` and ``stored_neighbors``; both must
    exist. Unresolved requests are quarantined with their reason.
    """
    from cantus.plans.serving import recommend_requests
    from cantus.sources.tables import assemble_vectors

    stored = read_stored_neighbors(spark, tables_dir)
    vectors = assemble_vectors(read_song_vectors(spark, tables_dir))
    ckpt, root = locations(spark, "recommend_requests", source, checkpoint, out)
    recs_t, unresolved_t = os.path.join(root, "recommendations"), os.path.join(root, "unresolved")

    index = SongIndex(*(cut_lineage(songs) for songs in answer_index(vectors, stored)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        recs, unresolved = recommend_requests(batch, stored, vectors, index)
        write_batch(recs, recs_t, batch_id)
        write_batch(unresolved, unresolved_t, batch_id)
        batch.unpersist()

    stream = _read_stream(spark, source, REQUESTS_SCHEMA, max_files).dropDuplicates(["request_id"])
    run_to_completion(stream, f"recommend_requests_{os.path.basename(root)}", handle, ckpt)
    return read_batches(spark, recs_t, RECS_SCHEMA).drop("batch_id")


def request_counts_hourly_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str | None = None,
    out: str | None = None,
    lateness: str = "13 hours",
    max_files: int | None = None,
) -> DataFrame:
    """Hourly distinct-request counts by event time and channel, accepting rows up to ``lateness`` late.

    Duplicates are dropped within the watermark and window state is bounded by it. Each
    micro-batch writes the windows it updated; the result keeps each window's latest count.
    Returns ``window_start, channel, requests``.
    """
    ckpt, root = locations(spark, "request_counts_hourly", source, checkpoint, out)
    updates_t = os.path.join(root, "updates")
    stream = (
        _read_stream(spark, source, REQUESTS_SCHEMA, max_files)
        .where(F.col("requested_at").isNotNull())
        .withWatermark("requested_at", lateness)
        .dropDuplicatesWithinWatermark(["request_id"])
        .groupBy(F.window("requested_at", "1 hour"), "channel")
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(F.col("window.start").alias("window_start"), "channel", "requests")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, updates_t, batch_id)

    run_to_completion(stream, f"request_counts_{os.path.basename(root)}", handle, ckpt, output_mode="update")
    updates = read_batches(spark, updates_t, HOURLY_SCHEMA)
    latest = updates.groupBy("window_start", "channel").agg(
        F.max_by("requests", "batch_id").cast("bigint").alias("requests")
    )
    return write_parquet(latest, os.path.join(root, "counts"))


def stream_ingest_catalog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the ``lyrics`` table of ``source_dir`` into the cleaned item table."""
    return ingest_catalog_stream(spark, table_path(source_dir, "lyrics"), max_chars=MAX_CHARS)


def stream_hashed_tf_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the ``lyrics`` table of ``source_dir`` into hashed term counts."""
    return hashed_tf_stream(spark, table_path(source_dir, "lyrics"), max_chars=MAX_CHARS)


def stream_recommend_requests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the request log of ``source_dir`` through the recommender."""
    return recommend_requests_stream(spark, table_path(source_dir, "song_requests"), source_dir)


def stream_request_counts_hourly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the request log of ``source_dir`` into hourly counts."""
    return request_counts_hourly_stream(spark, table_path(source_dir, "song_requests"))
