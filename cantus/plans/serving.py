"""Serving jobs over the two saved tables (latent vectors and stored neighbour lists) and the request log.

Every job takes the session and the folder holding the tables. Jobs that save results
write them under :func:`cantus.config.output_path` and return the saved table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cantus.config import cut_lineage, output_path
from cantus.functions.text import MAX_CHARS
from cantus.operators import requests as req_ops
from cantus.operators import serving
from cantus.operators.heavy_keys import heavy_keys, join_evenly
from cantus.operators.lsh import BUCKET_LENGTH, NUM_TABLES, candidate_pair_count, dense_bucket_array, random_directions
from cantus.operators.neighbors import (
    MAX_DISTANCE,
    dense_neighbors,
    dense_neighbors_of,
    dense_rows,
    label_pairs,
    similarity_join_exact,
    similarity_join_lsh,
)
from cantus.sources.tables import (
    assemble_vectors,
    feature_columns,
    read_requests,
    read_song_vectors,
    read_stored_neighbors,
    write_parquet,
)

RECOMMEND_REQUEST_COLUMNS = ["request_id", "channel"] + serving.RECOMMENDATION_COLUMNS


def vectors_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The saved latent vectors as ``track_id, artist, song, vector`` (``array<float>``)."""
    return assemble_vectors(read_song_vectors(spark, source_dir))


def assemble_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Saved wide vectors gathered into one float array per song, in numeric column order."""
    return vectors_of(spark, source_dir)


def normalize_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every saved vector scaled to unit length (zeros stay zeros), as 100 floats."""
    from cantus.operators.lsa import normalize_vector

    v = vectors_of(spark, source_dir)
    return v.select("track_id", "artist", "song", normalize_vector(F.col("vector")).alias("vector"))


def validate_vectors(vectors_wide: DataFrame) -> DataFrame:
    """``track_id, norm, status`` for every saved vector: ``non_finite``, ``zero``, ``ok`` or ``bad_norm``."""
    cols = [F.col(c).cast("double") for c in feature_columns(vectors_wide)]
    sq = cols[0] * cols[0]
    for c in cols[1:]:
        sq = sq + c * c
    non_finite = F.lit(False)
    all_zero = F.lit(True)
    for c in cols:
        non_finite = non_finite | F.isnan(c) | (F.abs(c) == float("inf"))
        all_zero = all_zero & (c == 0)
    norm = F.sqrt(sq)
    status = (
        F.when(non_finite, "non_finite")
        .when(all_zero, "zero")
        .when(F.abs(norm - 1.0) <= 1e-5, "ok")
        .otherwise("bad_norm")
    )
    return vectors_wide.select("track_id", norm.alias("norm"), status.alias("status"))


def validate_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check every saved vector; rows that are not finite or not unit length are quarantined."""
    checked = cut_lineage(validate_vectors(read_song_vectors(spark, source_dir)))
    write_parquet(checked.where(F.col("status").isin("non_finite", "bad_norm")), output_path(spark, "quarantine/vectors"))
    return checked


def validate_stored_neighbors(stored: DataFrame, vectors: DataFrame) -> DataFrame:
    """``track_id, rank, similar_id, status`` with the first problem of each stored row, or ``ok``."""
    known = vectors.select("track_id").distinct()
    k_track = known.withColumn("_known_track", F.lit(True))
    k_sim = known.select(F.col("track_id").alias("similar_id")).withColumn("_known_sim", F.lit(True))
    from pyspark.sql import Window

    repeats = F.count(F.lit(1)).over(Window.partitionBy("track_id", "rank"))
    d = F.col("distance")
    rows = stored.join(k_track, "track_id", "left").join(k_sim, "similar_id", "left").withColumn("_rep", repeats)
    status = (
        F.when(F.col("similar_id") == F.col("track_id"), "self_pair")
        .when(F.col("_known_track").isNull(), "unknown_track")
        .when(F.col("_known_sim").isNull(), "unknown_neighbor")
        .when(d.isNull() | F.isnan(d) | (d < 0) | (d >= MAX_DISTANCE), "bad_distance")
        .when(F.col("rank").isNull() | (F.col("rank") < 1) | (F.col("rank") > 10) | (F.col("_rep") > 1), "bad_rank")
        .otherwise("ok")
    )
    return rows.select("track_id", "rank", "similar_id", status.alias("status"))


def validate_stored_neighbors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check every stored neighbour row; rows that are not ``ok`` are quarantined."""
    stored = read_stored_neighbors(spark, source_dir)
    vectors = read_song_vectors(spark, source_dir).select("track_id")
    checked = cut_lineage(validate_stored_neighbors(stored, vectors))
    write_parquet(checked.where(F.col("status") != "ok"), output_path(spark, "quarantine/stored_neighbors"))
    return checked


def label_collisions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display labels shared by different song keys, with the key each resolves to."""
    from cantus.operators.items import label_collisions

    return label_collisions(read_song_vectors(spark, source_dir).select("track_id", "artist", "song"))


def list_labels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The song picker: distinct labels numbered in code-point order."""
    from cantus.plans.features import list_labels

    return list_labels(read_song_vectors(spark, source_dir).select("artist", "song"))


def catalog_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row run report over the catalog and both saved tables."""
    from cantus.operators.items import catalog_counts, prepare_items
    from cantus.sources.tables import read_lyrics

    lyrics = read_lyrics(spark, source_dir)
    return catalog_counts(
        lyrics, prepare_items(lyrics, MAX_CHARS), read_song_vectors(spark, source_dir), read_stored_neighbors(spark, source_dir)
    )


def _api_keys(requests: DataFrame) -> DataFrame:
    return requests.where((F.col("channel") == "api") & F.col("artist").isNotNull() & F.col("song").isNotNull()).select(
        "artist", "song"
    )


def resolve_display_name_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each label chosen on the page resolved to the key of its first catalog row by id."""
    reqs = read_requests(spark, source_dir).where(F.col("channel") == "page")
    vectors = read_song_vectors(spark, source_dir).select("track_id", "artist", "song")
    return serving.resolve_display_names(reqs, vectors)


def lookup_neighbors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored rows of every key requested through the api, exact and case-sensitive."""
    keys = _api_keys(read_requests(spark, source_dir))
    return serving.lookup_neighbors(keys, read_stored_neighbors(spark, source_dir))


def live_recommend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live cosine top ten for every key requested through the api."""
    keys = _api_keys(read_requests(spark, source_dir))
    return serving.live_recommend(keys, vectors_of(spark, source_dir))


def score_stored_neighbors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored row with its cosine and 0-100 match percentage."""
    scored = serving.score_stored(read_stored_neighbors(spark, source_dir))
    return scored.select("track_id", "rank", "similar_id", "cosine", "match_pct")


def similarity_join_exact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ordered pairs of saved vectors closer than 1.1."""
    return similarity_join_exact(vectors_of(spark, source_dir))


def similarity_join_lsh_job(
    spark: SparkSession, source_dir: str, bucket_length: float = BUCKET_LENGTH, num_tables: int = NUM_TABLES, seed: int = 42
) -> DataFrame:
    """Pairs closer than 1.1 among random-projection LSH candidates of the saved vectors."""
    v = vectors_of(spark, source_dir)
    dim = len(feature_columns(read_song_vectors(spark, source_dir)))
    return similarity_join_lsh(v, random_directions(dim, num_tables, seed), bucket_length)


def vector_neighbors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to ten nearest songs per song in the latent space, labelled with both keys."""
    v = vectors_of(spark, source_dir)
    ranked = dense_neighbors(v)
    keys = v.select(F.col("track_id").alias("item_id"), "artist", "song")
    labelled = label_pairs(ranked.withColumnRenamed("track_id", "item_id"), keys)
    return labelled.select(
        F.col("item_id").alias("track_id"), "artist", "song", "similar_id", "similar_artist", "similar_song", "distance", "rank"
    )


def compare_neighbor_spaces_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stored track: stored list length, latent list length and their overlap."""
    stored = read_stored_neighbors(spark, source_dir)
    v = vectors_of(spark, source_dir)
    tracks = stored.select("track_id").distinct()
    latent = cut_lineage(dense_neighbors_of(tracks, v))
    stored_counts = stored.groupBy("track_id").agg(F.count(F.lit(1)).alias("stored_count"))
    latent_counts = latent.groupBy("track_id").agg(F.count(F.lit(1)).alias("vector_count"))
    overlap = (
        stored.select("track_id", "similar_id")
        .join(latent.select("track_id", "similar_id"), ["track_id", "similar_id"])
        .groupBy("track_id")
        .agg(F.count(F.lit(1)).alias("overlap"))
    )
    return (
        stored_counts.join(latent_counts, "track_id", "left")
        .join(overlap, "track_id", "left")
        .select(
            "track_id",
            F.col("stored_count").cast("bigint"),
            F.coalesce("vector_count", F.lit(0)).cast("bigint").alias("vector_count"),
            F.coalesce("overlap", F.lit(0)).cast("bigint").alias("overlap"),
        )
    )


def lsh_recall_job(
    spark: SparkSession,
    source_dir: str,
    bucket_length: float = BUCKET_LENGTH,
    num_tables: int = NUM_TABLES,
    seed: int = 42,
    max_distance: float = MAX_DISTANCE,
) -> DataFrame:
    """How many exact pairs the LSH candidate step finds, and how many pairs it compares.

    One row: settings, ``exact_pairs``, ``found_pairs``, ``recall``, ``candidate_pairs``,
    ``all_pairs`` and ``candidate_share``. Candidates are counted by inclusion-exclusion
    over the tables, without listing them.
    """
    v = cut_lineage(vectors_of(spark, source_dir))
    dim = len(feature_columns(read_song_vectors(spark, source_dir)))
    dirs = random_directions(dim, num_tables, seed)
    exact = similarity_join_exact(v, max_distance).count()
    found = similarity_join_lsh(v, dirs, bucket_length, max_distance).count()
    rows = dense_rows(v)
    n = rows.count()
    signatures = rows.select(dense_bucket_array(F.col("vector"), dirs, bucket_length).alias("buckets"))
    candidates = candidate_pair_count(signatures, num_tables).collect()[0]["candidate_pairs"]
    all_pairs = n * (n - 1)
    row = (
        float(bucket_length),
        int(num_tables),
        int(seed),
        int(exact),
        int(found),
        float(found / exact) if exact else None,
        int(candidates),
        int(all_pairs),
        float(candidates / all_pairs) if all_pairs else None,
    )
    schema = (
        "bucket_length double, num_tables int, seed int, exact_pairs bigint, found_pairs bigint, recall double, "
        "candidate_pairs bigint, all_pairs bigint, candidate_share double"
    )
    return spark.createDataFrame([row], schema)


def recommend_requests(
    requests: DataFrame, stored: DataFrame, vectors: DataFrame, index: serving.SongIndex | None = None
) -> tuple[DataFrame, DataFrame]:
    """``(recommendations, unresolved)`` for a request log.

    Each distinct request resolves to a key; its rows are the key's stored rows when any
    exist, else the key's live top ten. Per-key results are computed once per distinct
    key and joined back to the requests. Callers with many logs for the same tables build
    the ``index`` (:func:`cantus.operators.requests.answer_index`) once.
    """
    outcomes = cut_lineage(req_ops.request_outcomes(requests, index or req_ops.answer_index(vectors, stored)))
    served = outcomes.where(F.col("outcome").isin("stored", "live"))
    per_key = serving.recommend_keys(served.select("artist", "song"), stored, vectors)
    served, key = served.select("request_id", "channel", "artist", "song"), ["artist", "song"]
    recs = join_evenly(served, per_key, key, "request_id", heavy_keys(served, key))
    unresolved = outcomes.where(~F.col("outcome").isin("stored", "live")).select(
        "request_id", "channel", F.col("outcome").alias("reason")
    )
    return recs.select(*RECOMMEND_REQUEST_COLUMNS), unresolved


def recommend_requests_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer every logged request; save the recommendations and quarantine the unresolved."""
    stored = read_stored_neighbors(spark, source_dir)
    vectors = vectors_of(spark, source_dir)
    recs, unresolved = recommend_requests(read_requests(spark, source_dir), stored, vectors)
    base = out_dir or output_path(spark, "serving")
    write_parquet(unresolved, f"{base}/unresolved_requests")
    return write_parquet(recs, f"{base}/recommendations")


def unresolved_requests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The requests that get no recommendation, each with the first reason that applies."""
    index = req_ops.answer_index(vectors_of(spark, source_dir), read_stored_neighbors(spark, source_dir))
    outcomes = req_ops.request_outcomes(read_requests(spark, source_dir), index)
    return outcomes.where(~F.col("outcome").isin("stored", "live")).select(
        "request_id", "channel", F.col("outcome").alias("reason")
    )


def recommend_catalog_job(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Precompute recommendations for every distinct key of the catalog and save them."""
    vectors = vectors_of(spark, source_dir)
    stored = read_stored_neighbors(spark, source_dir)
    recs = serving.recommend_keys(vectors.select("artist", "song"), stored, vectors)
    return write_parquet(recs, out or output_path(spark, "serving/catalog_recommendations"))


def ingest_requests(requests: DataFrame, vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: valid distinct requests with their resolved song, and the rest with a reason."""
    checked = req_ops.validate_requests(requests)
    valid = checked.where(F.col("problem").isNull()).drop("problem")
    resolved = serving.resolve_requests(valid, serving.index_songs(vectors)).select(
        "request_id",
        "requested_at",
        "received_at",
        "channel",
        F.when(F.col("channel") == "api", F.col("req_artist")).otherwise(F.col("artist")).alias("artist"),
        F.when(F.col("channel") == "api", F.col("req_song")).otherwise(F.col("song")).alias("song"),
        "item_id",
    )
    quarantine = checked.where(F.col("problem").isNotNull()).withColumnRenamed("problem", "reason")
    return resolved, quarantine


def ingest_requests_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and de-duplicate the request log, resolve each request, save clean and quarantined rows."""
    vectors = read_song_vectors(spark, source_dir).select("track_id", "artist", "song")
    clean, quarantine = ingest_requests(read_requests(spark, source_dir), vectors)
    base = out_dir or output_path(spark, "requests")
    write_parquet(quarantine, f"{base}/quarantine")
    return write_parquet(clean, f"{base}/clean")


def request_coverage_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and channel: requests served from stored lists, live, or not at all."""
    index = req_ops.answer_index(vectors_of(spark, source_dir), read_stored_neighbors(spark, source_dir))
    outcomes = req_ops.request_outcomes(read_requests(spark, source_dir), index)
    return req_ops.coverage_daily(outcomes)


def top_requested_songs_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, the ten most requested resolved songs."""
    vectors = read_song_vectors(spark, source_dir).select("track_id", "artist", "song")
    return req_ops.top_requested_daily(read_requests(spark, source_dir), vectors)


def approx_distinct_songs_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and channel, the approximate number of distinct songs requested."""
    return req_ops.approx_distinct_songs_daily(read_requests(spark, source_dir))


def arrival_lag_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, approximate median and 99th percentile and the maximum of the arrival lag."""
    return req_ops.arrival_lag_quantiles(read_requests(spark, source_dir))

