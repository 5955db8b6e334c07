"""Serving: resolve requests to songs, look up stored lists, live cosine fallback, scoring.

Requests are de-duplicated and their distinct keys resolved before any join back to the
log, so a song asked for by a tenth of all requests is resolved once. The live fallback
scores distinct query keys against all non-zero vectors in the tile engine.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cantus.functions.scoring import cosine_from_unit_distance, match_percent
from cantus.functions.text import display_label
from cantus.operators.blocks import TILE_ROWS, SearchSpec, cross_join, rank_pairs
from cantus.operators.heavy_keys import heavy_keys, join_evenly
from cantus.operators.neighbors import TOP_K, is_nonzero

RECOMMENDATION_COLUMNS = [
    "artist",
    "song",
    "origin",
    "item_id",
    "similar_id",
    "similar_artist",
    "similar_song",
    "distance",
    "rank",
    "cosine",
    "match_pct",
]


def label_index(vectors: DataFrame) -> DataFrame:
    """``label, artist, song, item_id``: each display label's first row by ``track_id``.

    The label is ``artist - song`` exactly as stored. ``min_by`` is combined map-side, so
    labels carried by many rows cost no more than others.
    """
    labelled = vectors.select("track_id", "artist", "song", display_label(F.col("artist"), F.col("song")).alias("label"))
    return (
        labelled.where(F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.min_by(F.struct("artist", "song", "track_id"), F.col("track_id")).alias("_f"))
        .select("label", F.col("_f.artist").alias("artist"), F.col("_f.song").alias("song"), F.col("_f.track_id").alias("item_id"))
    )


def key_index(vectors: DataFrame) -> DataFrame:
    """``artist, song, item_id``: each exact key's lowest ``track_id``."""
    return vectors.groupBy("artist", "song").agg(F.min("track_id").alias("item_id"))


def resolve_display_names(labels: DataFrame, vectors: DataFrame) -> DataFrame:
    """``label, artist, song, item_id`` for each distinct non-null label of ``labels``; unknown labels give no row."""
    wanted = labels.select("label").where(F.col("label").isNotNull()).distinct()
    return label_index(vectors).join(wanted, "label", "left_semi")


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``; repeated deliveries are identical rows."""
    return requests.dropDuplicates(["request_id"])


class SongIndex(NamedTuple):
    """The songs that requests can name: by display label and by exact key."""

    labels: DataFrame
    keys: DataFrame


def index_songs(vectors: DataFrame, facts: DataFrame | None = None) -> SongIndex:
    """The index of a catalog; columns of ``facts`` (one row per ``artist, song``) are carried along."""
    index = SongIndex(label_index(vectors), key_index(vectors))
    return index if facts is None else SongIndex(*(songs.join(facts, ["artist", "song"], "left") for songs in index))


def resolve_requests(requests: DataFrame, index: SongIndex) -> DataFrame:
    """Each distinct request with its resolved song and, when it fails, the first reason.

    Columns: ``request_id, requested_at, received_at, channel, label, req_artist,
    req_song, artist, song, item_id, reason`` and the facts of the index. Page rows resolve by
    label, api rows by exact key (``item_id`` = the key's lowest ``track_id``). ``reason`` is
    ``unknown_label``, ``missing_song``, ``unknown_key``, ``invalid_channel`` or null. Labels and
    songs with a large share of the log are looked up by several tasks.
    """
    asked = requests.withColumnsRenamed({"artist": "req_artist", "song": "req_song"})
    keys = index.keys.withColumns({"req_artist": F.col("artist"), "req_song": F.col("song")})
    first_reason = {
        "page": F.lit("unknown_label"),
        "api": F.when(F.col("req_artist").isNull() | F.col("req_song").isNull(), F.lit("missing_song")).otherwise(F.lit("unknown_key")),
    }
    resolved = dedupe_requests(asked).where(~F.col("channel").isin("page", "api") | F.col("channel").isNull())
    resolved = resolved.withColumn("reason", F.lit("invalid_channel"))
    for channel, songs, on in (("page", index.labels, ["label"]), ("api", keys, ["req_artist", "req_song"])):
        rows = asked.where(F.col("channel") == channel)
        found = join_evenly(dedupe_requests(rows), songs, on, "request_id", heavy_keys(rows, on), "left")
        found = found.withColumn("reason", F.when(F.col("item_id").isNull(), first_reason[channel]))
        resolved = found.unionByName(resolved, allowMissingColumns=True)
    named = ["request_id", "requested_at", "received_at", "channel", "label", "req_artist", "req_song", "artist", "song", "item_id", "reason"]
    return resolved.select(*named, *(c for c in resolved.columns if c not in named))


def lookup_neighbors(keys: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored rows whose exact ``(artist, song)`` is among ``keys``, with ``item_id = track_id``.

    Every list carrying a key is returned, so tracks sharing a key merge (ranks repeat).
    """
    wanted = keys.select("artist", "song").where(F.col("artist").isNotNull() & F.col("song").isNotNull()).distinct()
    return stored.join(wanted, ["artist", "song"], "left_semi").select(
        "artist",
        "song",
        F.col("track_id").alias("item_id"),
        "similar_id",
        "similar_artist",
        "similar_song",
        "distance",
        "rank",
    )


def _key_string(artist: F.Column, song: F.Column) -> F.Column:
    """One string per exact key; JSON keeps it injective whatever characters the names hold."""
    return F.to_json(F.array(artist, song))


def live_recommend(keys: DataFrame, vectors: DataFrame, k: int = TOP_K, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Live top ``k`` for each distinct requested key, by latent cosine, with no threshold.

    The query vector is the key's row with the lowest ``track_id`` (the ``item_id``); a
    key in no row, or with a zero query vector, gives no rows. Candidates are all non-zero
    vectors whose key differs. ``distance = 1 - cosine``. ``vectors`` holds
    ``track_id, artist, song, vector``.
    """
    wanted = keys.select("artist", "song").where(F.col("artist").isNotNull() & F.col("song").isNotNull()).distinct()
    first = vectors.groupBy("artist", "song").agg(
        F.min_by(F.struct("track_id", "vector"), F.col("track_id")).alias("_q")
    )
    queries = (
        first.join(wanted, ["artist", "song"], "left_semi")
        .select(
            F.col("_q.track_id").alias("item_id"),
            F.col("_q.vector").alias("vector"),
            _key_string(F.col("artist"), F.col("song")).alias("key"),
        )
        .where(is_nonzero(F.col("vector")))
    )
    candidates = vectors.where(is_nonzero(F.col("vector"))).select(
        F.col("track_id").alias("item_id"), "vector", _key_string(F.col("artist"), F.col("song")).alias("key")
    )
    spec = SearchSpec(metric="cosine", k=k, exclude_same_key=True)
    pairs = cross_join(queries, queries.count(), candidates, candidates.count(), spec, tile_rows)
    ranked = rank_pairs(pairs, k, descending=True)
    q_keys = vectors.select(F.col("track_id").alias("item_id"), "artist", "song")
    s_keys = vectors.select(
        F.col("track_id").alias("similar_id"), F.col("artist").alias("similar_artist"), F.col("song").alias("similar_song")
    )
    return (
        ranked.join(q_keys, "item_id")
        .join(s_keys, "similar_id")
        .select(
            "artist",
            "song",
            "item_id",
            "similar_id",
            "similar_artist",
            "similar_song",
            F.col("score").alias("cosine"),
            (F.lit(1.0) - F.col("score")).alias("distance"),
            "rank",
        )
    )


def score_stored(stored: DataFrame) -> DataFrame:
    """Stored rows with ``cosine = 1 - d^2/2`` and the 0-100 ``match_pct``."""
    cosine = cosine_from_unit_distance(F.col("distance"))
    return stored.withColumn("cosine", cosine).withColumn("match_pct", match_percent(F.col("cosine")))


def recommend_keys(keys: DataFrame, stored: DataFrame, vectors: DataFrame, k: int = TOP_K) -> DataFrame:
    """Recommendation rows for each distinct key: stored rows when it has any, else live.

    A short stored list is never topped up. Output columns: :data:`RECOMMENDATION_COLUMNS`.
    """
    wanted = keys.select("artist", "song").where(F.col("artist").isNotNull() & F.col("song").isNotNull()).distinct()
    stored_rows = score_stored(lookup_neighbors(wanted, stored)).withColumn("origin", F.lit("stored"))
    stored_keys = stored.select("artist", "song").distinct()
    live_keys = wanted.join(stored_keys, ["artist", "song"], "left_anti")
    live_rows = live_recommend(live_keys, vectors, k).withColumn("origin", F.lit("live"))
    live_rows = live_rows.withColumn("match_pct", match_percent(F.col("cosine")))
    return stored_rows.select(*RECOMMENDATION_COLUMNS).unionByName(live_rows.select(*RECOMMENDATION_COLUMNS))
