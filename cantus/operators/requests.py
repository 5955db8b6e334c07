"""Request-log operators: per-request outcome, validation and daily reports.

A request's outcome (``stored``, ``live`` or the reason it fails) follows from facts about
its resolved key alone: whether stored lists carry it, whether its query vector is zero,
and whether any other non-zero vector exists. Those facts are one aggregate per key, so
the reports never run the live search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cantus.operators.neighbors import is_nonzero
from cantus.operators.serving import SongIndex, dedupe_requests, index_songs, key_index, label_index, resolve_requests


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def key_answers(vectors: DataFrame, stored: DataFrame) -> DataFrame:
    """``artist, song, answer``: how requests for each key of the catalog end.

    ``stored`` when a stored list carries the key, else ``zero_vector`` when the vector of its lowest
    track is all zeros, ``no_candidates`` when no other song has a non-zero vector, else ``live``.
    """
    per_key = vectors.groupBy("artist", "song").agg(
        F.min_by(is_nonzero(F.col("vector")), F.col("track_id")).alias("query_nonzero"),
        F.sum(F.when(is_nonzero(F.col("vector")), 1).otherwise(0)).alias("nonzero_rows"),
    )
    stored_keys = stored.select("artist", "song").distinct().withColumn("has_stored", F.lit(True))
    total_nonzero = vectors.where(is_nonzero(F.col("vector"))).count()
    answer = (
        F.when(F.col("has_stored"), F.lit("stored"))
        .when(~F.col("query_nonzero"), F.lit("zero_vector"))
        .when(F.lit(total_nonzero) - F.col("nonzero_rows") <= 0, F.lit("no_candidates"))
        .otherwise(F.lit("live"))
    )
    return per_key.join(stored_keys, ["artist", "song"], "left").select("artist", "song", answer.alias("answer"))


def answer_index(vectors: DataFrame, stored: DataFrame) -> SongIndex:
    """The songs that requests can name, each with how requests for it end."""
    return index_songs(vectors.select("track_id", "artist", "song"), key_answers(vectors, stored))


def request_outcomes(requests: DataFrame, index: SongIndex) -> DataFrame:
    """Every distinct request with ``outcome``: ``stored``, ``live`` or a failure reason.

    Reasons, first that applies: ``unknown_label``, ``missing_song``, ``unknown_key``,
    ``zero_vector`` (no stored rows and a zero query vector), ``no_candidates`` (no other
    non-zero vector exists), ``invalid_channel``. ``index`` comes from :func:`answer_index`.
    """
    return resolve_requests(requests, index).withColumn("outcome", F.coalesce("reason", "answer")).drop("answer")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests with ``problem``: null when valid, else why the row is unusable."""
    reqs = dedupe_requests(requests)
    problem = (
        F.when(F.col("channel") == "page", F.when(F.col("label").isNull(), F.lit("missing_label")))
        .when(
            F.col("channel") == "api",
            F.when(F.col("artist").isNull() | F.col("song").isNull(), F.lit("missing_song")),
        )
        .otherwise(F.lit("invalid_channel"))
    )
    return reqs.withColumn("problem", problem)


def coverage_daily(outcomes: DataFrame) -> DataFrame:
    """Per UTC day (of ``requested_at``, else ``received_at``) and channel: requests by outcome."""
    day = utc_date(F.coalesce(F.col("requested_at"), F.col("received_at")))
    return (
        outcomes.withColumn("day", day)
        .groupBy("day", "channel")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count(F.when(F.col("outcome") == "stored", 1)).alias("stored"),
            F.count(F.when(F.col("outcome") == "live", 1)).alias("live"),
            F.count(F.when(~F.col("outcome").isin("stored", "live"), 1)).alias("unresolved"),
        )
    )


def top_requested_daily(requests: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day of ``requested_at``: the ``k`` resolved songs asked about most often.

    Requests are counted per day and requested name before any join, so a song asked for
    by a large share of all requests is a handful of rows when names are resolved.
    """
    asked = dedupe_requests(requests).where(F.col("requested_at").isNotNull())
    asked = asked.groupBy(utc_date(F.col("requested_at")).alias("day"), "channel", "label", "artist", "song").count()
    by_label = asked.where(F.col("channel") == "page").select("day", "label", "count").join(label_index(vectors), "label")
    by_key = asked.where(F.col("channel") == "api").join(key_index(vectors), ["artist", "song"])
    columns = ["day", "artist", "song", "count"]
    named = by_label.select(*columns).unionByName(by_key.select(*columns))
    counts = named.groupBy("day", "artist", "song").agg(F.sum("count").alias("requests"))
    w = Window.partitionBy("day").orderBy(F.desc("requests"), F.asc("artist"), F.asc("song"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("day", "rank", "artist", "song", "requests")


def approx_distinct_songs_daily(requests: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per UTC day of ``requested_at`` and channel: approximate distinct songs requested.

    A page row's song is its label, an api row's song its ``(artist, song)``, as given.
    HyperLogLog++ with ``relative_sd`` keeps a few kilobytes per group.
    """
    song = (
        F.when(F.col("channel") == "page", F.col("label"))
        .when(
            F.col("channel") == "api",
            F.when(F.col("artist").isNotNull() & F.col("song").isNotNull(), F.to_json(F.array("artist", "song"))),
        )
    )
    rows = requests.where(F.col("requested_at").isNotNull()).withColumn("_song", song).where(F.col("_song").isNotNull())
    return rows.groupBy(utc_date(F.col("requested_at")).alias("day"), "channel").agg(
        F.approx_count_distinct("_song", relative_sd).cast("bigint").alias("songs")
    )


def arrival_lag_quantiles(requests: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of ``received_at``: request count, approximate median and 99th percentile lag, and the maximum.

    The lag is ``received_at - requested_at`` in fractional seconds, over distinct
    requests with a known ``requested_at``.
    """
    reqs = dedupe_requests(requests).where(F.col("requested_at").isNotNull())
    lag = (F.unix_micros("received_at") - F.unix_micros("requested_at")) / F.lit(1_000_000.0)
    return (
        reqs.withColumn("_lag", lag)
        .groupBy(utc_date(F.col("received_at")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.percentile_approx("_lag", 0.5, accuracy).alias("p50_lag"),
            F.percentile_approx("_lag", 0.99, accuracy).alias("p99_lag"),
            F.max("_lag").alias("max_lag"),
        )
    )
