"""Reports that explain and check the recommendations: what is shown, why, and how stable it is.

Every job takes the session and the folder holding the tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cantus.config import cut_lineage, output_path
from cantus.functions.text import EDGE_WHITESPACE_CLASS, display_label
from cantus.operators import hashed, serving, sketches, vocab
from cantus.operators.blocks import TILE_ROWS, SearchSpec, lsh_self_join, rank_pairs, self_join, sparse_rows
from cantus.operators.groups import group_vectors
from cantus.operators.inverted import search_among, tally_search
from cantus.operators.items import drop_incomplete
from cantus.operators.lsh import BUCKET_LENGTH, NUM_TABLES, candidate_pair_count, random_directions
from cantus.operators.neighbors import MAX_DISTANCE, TOP_K, is_nonzero, lsh_sparse_buckets
from cantus.operators.numbering import consecutive_positions
from cantus.operators.requests import answer_index, request_outcomes, utc_date
from cantus.plans.features import cleaned_items
from cantus.plans.serving import vectors_of
from cantus.plans.training import build_neighbors
from cantus.sources.csv_catalog import MISSING_MARKERS
from cantus.sources.tables import (
    assemble_vectors,
    feature_columns,
    read_answer_log,
    read_lyrics,
    read_requests,
    read_song_vectors,
    read_stored_neighbors,
    write_parquet,
)


def song_exposure(requests: DataFrame, stored: DataFrame, vectors: DataFrame) -> DataFrame:
    """``track_id, artist, song, shown, stored, live``: in how many answers each catalog song appeared.

    Requests are counted per song asked about, and each count is spread once over that
    song's list, so the answers themselves are never written out.
    """
    outcomes = request_outcomes(requests, answer_index(vectors, stored)).where(F.col("outcome").isin("stored", "live"))
    asked = cut_lineage(outcomes.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("requests")))
    lists = serving.recommend_keys(asked, stored, vectors).select("artist", "song", "similar_id", "origin").distinct()
    counts = (
        lists.join(asked, ["artist", "song"])
        .groupBy(F.col("similar_id").alias("track_id"))
        .agg(*(F.sum(F.when(F.col("origin") == o, F.col("requests"))).alias(o) for o in ("stored", "live")))
    )
    known = vectors.select("track_id", "artist", "song").join(counts, "track_id", "left").fillna(0, subset=["stored", "live"])
    return known.select("track_id", "artist", "song", (F.col("stored") + F.col("live")).alias("shown"), "stored", "live")


def song_exposure_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each song was recommended over the whole request log, to find hubs and blind spots."""
    return song_exposure(read_requests(spark, source_dir), read_stored_neighbors(spark, source_dir), vectors_of(spark, source_dir))


def similar_artists(vectors_wide: DataFrame, k: int = TOP_K, tile_rows: int = TILE_ROWS) -> DataFrame:
    """``artist, similar_artist, cosine, rank``: the ``k`` artists with the most similar mean vectors.

    Vectors of only zeros are left out of the means. Artists are numbered alphabetically,
    so that the search settles equal cosines by name.
    """
    features = feature_columns(vectors_wide)
    used = vectors_wide.where(F.greatest(*(F.abs(c) for c in features)) > 0).where(F.col("artist").isNotNull())
    means = used.groupBy("artist").agg(*(F.avg(F.col(c).cast("double")).alias(c) for c in features))
    profiles = means.select("artist", F.array(*features).alias("mean"))
    norm = F.sqrt(F.aggregate("mean", F.lit(0.0), lambda s, x: s + x * x))
    profiles = profiles.withColumn("norm", norm).where(F.col("norm") > 0)
    unit = profiles.select("artist", F.transform("mean", lambda x: x / F.col("norm")).alias("vector"))
    numbered = cut_lineage(consecutive_positions(unit, "artist", "item_id"))
    pairs = self_join(numbered, numbered.count(), SearchSpec(metric="cosine", k=k), tile_rows)
    names = numbered.select("item_id", "artist")
    others = numbered.select(F.col("item_id").alias("similar_id"), F.col("artist").alias("similar_artist"))
    ranked = rank_pairs(pairs, k, descending=True).join(names, "item_id").join(others, "similar_id")
    return ranked.select("artist", "similar_artist", F.col("score").alias("cosine"), "rank")


def similar_artists_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every artist, the ten artists whose lyrics are most alike."""
    return similar_artists(read_song_vectors(spark, source_dir))


def recover_requests(requests: DataFrame, vectors: DataFrame) -> DataFrame:
    """``request_id, artist, song, item_id`` of failed requests that name a song up to case and white space."""

    def loose(text: F.Column) -> F.Column:
        return F.regexp_replace(F.lower(text), EDGE_WHITESPACE_CLASS, "")

    failed = serving.resolve_requests(requests, serving.index_songs(vectors)).where(F.col("reason").isin("unknown_label", "unknown_key"))
    named = F.when(F.col("channel") == "page", F.col("label")).otherwise(display_label(F.col("req_artist"), F.col("req_song")))
    wanted = failed.select("request_id", loose(named).alias("name")).where(F.col("name").isNotNull())
    songs = (
        vectors.select(loose(display_label(F.col("artist"), F.col("song"))).alias("name"), "track_id", "artist", "song")
        .groupBy("name")
        .agg(F.min_by(F.struct("artist", "song", F.col("track_id").alias("item_id")), "track_id").alias("first"))
    )
    return wanted.join(songs, "name").select("request_id", "first.*")


def recover_requests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The song meant by each request that failed only because of case or white space."""
    return recover_requests(read_requests(spark, source_dir), read_song_vectors(spark, source_dir).select("track_id", "artist", "song"))


def songs_read_as_missing(lyrics: DataFrame) -> DataFrame:
    """``item_id, artist, song, field``: complete songs with a value that pandas would read as missing."""
    fields = ["artist", "song", "text"]
    first = F.coalesce(*(F.when(F.col(c).isin(MISSING_MARKERS), F.lit(c)) for c in fields))
    found = drop_incomplete(lyrics).select(F.col("track_id").alias("item_id"), "artist", "song", first.alias("field"))
    return found.where(F.col("field").isNotNull()).dropDuplicates(["item_id"])


def songs_read_as_missing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Songs that a loader with pandas' list of missing values would lose, such as one titled ``NA``."""
    return songs_read_as_missing(read_lyrics(spark, source_dir))


def latency_daily(requests: DataFrame, answers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of ``requested_at`` and channel: answered requests and quantiles of their waiting time in seconds.

    A request waits until its first answer was written; later writes repeat a failed batch.
    """
    written = answers.groupBy("request_id").agg(F.min("written_at").alias("written_at"))
    asked = serving.dedupe_requests(requests).where(F.col("requested_at").isNotNull())
    waited = (F.unix_micros("written_at") - F.unix_micros("requested_at")) / F.lit(1_000_000.0)
    return (
        asked.join(written, "request_id")
        .where(F.col("written_at").isNotNull())
        .groupBy(utc_date(F.col("requested_at")).alias("day"), "channel")
        .agg(
            F.count(F.lit(1)).alias("answered"),
            F.percentile_approx(waited, 0.5, accuracy).alias("p50_latency"),
            F.percentile_approx(waited, 0.99, accuracy).alias("p99_latency"),
            F.max(waited).alias("max_latency"),
        )
    )


def latency_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long requests waited for the serving stream, to size its trigger."""
    return latency_daily(read_requests(spark, source_dir), read_answer_log(spark, source_dir))


def song_reach_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, how much of the catalog listeners have reached so far; the days' sketches are saved for later spans."""
    days = write_parquet(sketches.sketch_requests(read_requests(spark, source_dir)), output_path(spark, "sketches/requested_songs"))
    return sketches.song_reach(days, sketches.sketch_catalog(read_song_vectors(spark, source_dir).select("artist", "song")))


def explain_neighbors(pairs: DataFrame, postings: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``track_id, similar_id, position, term, contribution``: the words that two neighbours share.

    A word contributes the product of its weights in both songs, so a pair's contributions
    sum to its cosine. Pairs stored in both directions are worked out once.
    """
    ends = [F.least("track_id", "similar_id").alias("a"), F.greatest("track_id", "similar_id").alias("b")]
    directed = pairs.select("track_id", "similar_id", *ends).distinct()
    one = postings.select(F.col("item_id").alias("a"), "term_id", F.col("weight").alias("weight_a"))
    other = postings.select(F.col("item_id").alias("b"), "term_id", F.col("weight").alias("weight_b"))
    shared = directed.select("a", "b").distinct().join(one, "a").join(other, ["b", "term_id"])
    shared = shared.select("a", "b", "term_id", (F.col("weight_a") * F.col("weight_b")).alias("contribution"))
    strongest = Window.partitionBy("a", "b").orderBy(F.round("contribution", 6).desc(), "term_id")
    placed = shared.withColumn("position", F.row_number().over(strongest).cast("int"))
    terms = F.broadcast(vocabulary.select("term_id", "term"))  # at most the vocabulary's cap; numbered alphabetically
    return directed.join(placed, ["a", "b"]).join(terms, "term_id").select("track_id", "similar_id", "position", "term", "contribution")


def explain_neighbors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shared words of every saved neighbour pair, strongest first."""
    postings, vocabulary = vocab.fit_transform_vocabulary(cleaned_items(spark, source_dir), vocab.MAX_FEATURES)
    return explain_neighbors(read_stored_neighbors(spark, source_dir), cut_lineage(postings), cut_lineage(vocabulary))


def list_stability(stored: DataFrame, sample: DataFrame, rerun: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per track with a stored list: how many of its neighbours were drawn again, and found again.

    ``sample`` holds the items (``item_id``) of another run, ``rerun`` its lists and
    ``catalog`` the lists over all items (``item_id, similar_id``).
    """
    drawn = sample.select("item_id")
    pairs = stored.select("track_id", "similar_id").distinct()
    pairs = pairs.join(drawn.select(F.col("item_id").alias("track_id"), F.lit(1).alias("track_drawn")), "track_id", "left")
    pairs = pairs.join(drawn.select(F.col("item_id").alias("similar_id"), F.lit(1).alias("similar_drawn")), "similar_id", "left")
    for name, lists in (("survived", rerun), ("listed", catalog)):
        found = lists.select(F.col("item_id").alias("track_id"), "similar_id", F.lit(1).alias(name))
        pairs = pairs.join(found, ["track_id", "similar_id"], "left")
    return pairs.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("stored_count"),
        F.count(F.col("track_drawn") + F.col("similar_drawn")).alias("resampled_count"),
        F.count("survived").alias("survived_count"),
        F.count("listed").alias("catalog_count"),
    )


def list_stability_job(spark: SparkSession, source_dir: str, sample_n: int = 10_000, seed: int = 43) -> DataFrame:
    """How many stored neighbours survive another seeded sample, to judge whether the sample is large enough."""
    items = cleaned_items(spark, source_dir)
    rerun, sample = build_neighbors(items, sample_n, method="exact", seed=seed)
    catalog, _ = build_neighbors(items, method="exact")
    return list_stability(read_stored_neighbors(spark, source_dir), sample, rerun, catalog)


def lsh_recall_hashed_job(
    spark: SparkSession,
    source_dir: str,
    num_features: int = hashed.NUM_FEATURES,
    bucket_length: float = BUCKET_LENGTH,
    num_tables: int = NUM_TABLES,
    max_distance: float = MAX_DISTANCE,
    seed: int = 42,
) -> DataFrame:
    """Recall and candidate share of the LSH step among the hashed TF-IDF vectors, over unordered pairs."""
    features, _ = hashed.fit_transform_hashed(cleaned_items(spark, source_dir), num_features)
    features = cut_lineage(features)
    directions = random_directions(num_features, num_tables, seed)
    buckets = lsh_sparse_buckets(features, "slot", directions, bucket_length)
    rows = cut_lineage(sparse_rows(features, "slot").join(buckets, "item_id"))
    n = rows.count()
    spec = SearchSpec(metric="unit_distance", max_distance=max_distance, dim=num_features)
    once = F.col("item_id") < F.col("similar_id")
    exact = search_among(rows, n, spec).where(once).count()
    found = lsh_self_join(rows, spec, compare_all=search_among).where(once).count()
    candidates = candidate_pair_count(rows.select("buckets"), num_tables).first()["candidate_pairs"] // 2
    pairs = n * (n - 1) // 2
    row = (pairs, exact, candidates, found, found / exact if exact else None, candidates / pairs if pairs else None)
    columns = "all_pairs bigint, exact_pairs bigint, candidate_pairs bigint, found_pairs bigint, recall double, candidate_share double"
    return spark.createDataFrame([row], columns)


def group_songs(vectors: DataFrame, k: int = 50) -> DataFrame:
    """``track_id, artist, song, group_id, cosine``: songs in ``k`` groups of like mood, numbered by size.

    ``vectors`` holds ``track_id, artist, song, vector``; songs whose vector is all zeros are in no group.
    """
    used = vectors.where(is_nonzero(F.col("vector")))
    placed = cut_lineage(group_vectors(used.select(F.col("track_id").alias("item_id"), "vector"), k))
    sizes = placed.groupBy("centre").agg(F.count(F.lit(1)).alias("songs"), F.min("item_id").alias("first"))
    numbered = sizes.select("centre", F.row_number().over(Window.orderBy(F.desc("songs"), "first")).alias("group_id"))
    grouped = placed.join(F.broadcast(numbered), "centre")  # at most k rows
    return used.join(grouped.withColumnRenamed("item_id", "track_id"), "track_id").select("track_id", "artist", "song", "group_id", "cosine")


def group_songs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole catalog in 50 groups, for listeners who browse without naming a song first."""
    return group_songs(assemble_vectors(read_song_vectors(spark, source_dir)))


def evaluate_recommendations(stored: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per artist, how often stored lists and live search recommend songs by the same artist.

    Columns: ``artist, songs, stored_rows, stored_hits, live_rows, live_hits, chance``. Both are judged on the
    songs that have a stored list; ``chance`` is the artist's share of the catalog, what blind guesses would hit.
    """
    keys = stored.select("artist", "song").distinct()
    other = (F.col("similar_artist") != F.col("artist")) | (F.col("similar_song") != F.col("song"))
    hit = (F.col("similar_artist") == F.col("artist")).cast("bigint")

    def tally(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("artist").agg(F.count(F.lit(1)).alias(f"{name}_rows"), F.sum(hit).alias(f"{name}_hits"))

    n_tracks = vectors.count()
    catalog = vectors.groupBy("artist").agg((F.count(F.lit(1)) / n_tracks).alias("chance"))
    rows = keys.groupBy("artist").agg(F.count(F.lit(1)).alias("songs"))
    for part in (tally(stored.where(other), "stored"), tally(serving.live_recommend(keys, vectors), "live"), catalog):
        rows = rows.join(part, "artist", "left")
    return rows.na.fill(0).select("artist", "songs", "stored_rows", "stored_hits", "live_rows", "live_hits", "chance")


def evaluate_recommendations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether saved lists beat live search, judged without ratings."""
    return evaluate_recommendations(read_stored_neighbors(spark, source_dir), assemble_vectors(read_song_vectors(spark, source_dir)))


def search_savings_job(spark: SparkSession, source_dir: str, num_features: int = hashed.NUM_FEATURES) -> DataFrame:
    """How much of the exact neighbour search the inverted lists save, to judge whether LSH is still worth its errors.

    One row: pairs of a full comparison and pairs scored, postings in the lists of all searched features and postings read.
    """
    features, _ = hashed.fit_transform_hashed(cleaned_items(spark, source_dir), num_features)
    rows = cut_lineage(sparse_rows(features, "slot"))
    return tally_search(rows, rows.count(), SearchSpec(metric="unit_distance", max_distance=MAX_DISTANCE, k=TOP_K, dim=num_features))
