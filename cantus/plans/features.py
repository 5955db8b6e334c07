"""Catalog and feature jobs: cleaned items, ids, sample, tokens, counts, IDF, TF-IDF, vocabulary.

Every job takes the session and the folder holding the source tables, and returns a
DataFrame. Jobs whose result is a saved artefact write it under the output folder
(:func:`cantus.config.output_path`), replacing any earlier table, and return the table
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cantus.config import cut_lineage, output_path
from cantus.functions.text import MAX_CHARS
from cantus.operators import hashed, items as item_ops, vocab
from cantus.operators.hashed import NUM_FEATURES
from cantus.sources.tables import read_lyrics, write_parquet


def cleaned_items(spark: SparkSession, source_dir: str, max_chars: int | None = MAX_CHARS) -> DataFrame:
    """The cleaned item table of ``lyrics``, materialised once for reuse; ``None`` keeps whole texts."""
    return cut_lineage(item_ops.prepare_items(read_lyrics(spark, source_dir), max_chars))


def prepare_items_job(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Clean the raw catalog into the item table every feature job reads, and save it."""
    items = item_ops.prepare_items(read_lyrics(spark, source_dir), MAX_CHARS)
    return write_parquet(items, out or output_path(spark, "items"))


def assign_ids_job(catalog: DataFrame, out: str) -> DataFrame:
    """Give every catalog row a unique id and save it once, so every reader sees the same ids."""
    return write_parquet(item_ops.assign_item_ids(catalog), out)


def sample_items_job(
    spark: SparkSession, source_dir: str, n: int | None = 10_000, seed: int = 42, out: str | None = None
) -> DataFrame:
    """Draw flow A's seeded fixed-size sample and save its item list ``item_id, artist, song``."""
    items = item_ops.prepare_items(read_lyrics(spark, source_dir), MAX_CHARS)
    sample = item_ops.sample_items(items, n, seed).select("item_id", "artist", "song")
    return write_parquet(sample, out or output_path(spark, "sampled_items"))


def duplicate_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Song keys held by more than one item: the case where lookups merge several lists."""
    return item_ops.duplicate_catalog_keys(item_ops.prepare_items(read_lyrics(spark, source_dir), MAX_CHARS))


def tokenize_whitespace_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flow A tokens of every item."""
    return hashed.tokenize_whitespace(item_ops.prepare_items(read_lyrics(spark, source_dir), MAX_CHARS))


def hashed_tf_job(spark: SparkSession, source_dir: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Flow A hashed term counts of every item."""
    items = item_ops.prepare_items(read_lyrics(spark, source_dir), MAX_CHARS)
    return hashed.hashed_tf(items, num_features)


def fit_idf_job(spark: SparkSession, source_dir: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Flow A IDF per hash slot, fitted over the whole catalog."""
    items = cleaned_items(spark, source_dir)
    counts = hashed.hashed_tf(items, num_features)
    return hashed.fit_idf(counts, items.count())


def hashed_tfidf_job(spark: SparkSession, source_dir: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """Flow A unit-length TF-IDF of every item, in long form."""
    features, _ = hashed.fit_transform_hashed(cleaned_items(spark, source_dir), num_features)
    return features


def tokenize_words_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flow B tokens of every item."""
    return vocab.tokenize_words(item_ops.prepare_items(read_lyrics(spark, source_dir), MAX_CHARS))


def build_vocabulary_job(spark: SparkSession, source_dir: str, max_features: int = vocab.MAX_FEATURES) -> DataFrame:
    """Flow B vocabulary with document frequency and smoothed IDF."""
    items = cleaned_items(spark, source_dir)
    tf = vocab.term_frequencies(items)
    return vocab.build_vocabulary(tf, items.count(), max_features)


def sublinear_tfidf_job(spark: SparkSession, source_dir: str, max_features: int = vocab.MAX_FEATURES) -> DataFrame:
    """Flow B document-term matrix in long form."""
    postings, _ = vocab.fit_transform_vocabulary(cleaned_items(spark, source_dir), max_features)
    return postings


def list_labels(vectors: DataFrame) -> DataFrame:
    """Distinct display labels numbered 1, 2, ... in code-point order (see ``consecutive_positions``)."""
    from cantus.functions.text import display_label
    from cantus.operators.numbering import consecutive_positions

    labels = vectors.select(display_label(F.col("artist"), F.col("song")).alias("label")).where(F.col("label").isNotNull())
    return consecutive_positions(labels.distinct(), "label", "position")
