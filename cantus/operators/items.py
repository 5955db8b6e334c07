"""Catalog cleaning, ids, sampling and catalog-level reports.

``prepare_items`` removes repeated deliveries with one shuffle on ``track_id``; every
per-item step downstream (tokenising, term counts, per-item norms) reuses that hash
partitioning, so the feature flows add no further shuffle of item rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cantus.functions.text import clean_text, display_label, is_present


def is_complete(columns: tuple[str, ...] = ("artist", "song", "text")) -> Column:
    """True where ``columns`` are all non-null and non-empty, else false."""
    return reduce(and_, (is_present(F.col(c)) for c in columns))


def drop_incomplete(catalog: DataFrame, columns: tuple[str, ...] = ("artist", "song", "text")) -> DataFrame:
    """Keep rows whose ``columns`` are all non-null and non-empty."""
    return catalog.where(is_complete(columns))


def prepare_items(lyrics: DataFrame, max_chars: int | None = None, id_col: str = "track_id") -> DataFrame:
    """Raw catalog rows to the cleaned item table ``item_id, artist, song, text``.

    Complete rows only (artist, song and text present and non-empty; titles such as
    ``'NA'`` are real titles), one row per id, text stripped and cut to ``max_chars`` code
    points. Cleaning runs after the de-duplicating shuffle, on every partition in
    parallel, and keeps the result partitioned by ``item_id``. Rows sharing an id are
    repeated deliveries of the same row, so any one of them is kept.
    """
    complete = drop_incomplete(lyrics).select(F.col(id_col).alias("item_id"), "artist", "song", "text")
    deduped = complete.dropDuplicates(["item_id"])
    return deduped.select("item_id", "artist", "song", clean_text(F.col("text"), max_chars).alias("text"))


def assign_item_ids(catalog: DataFrame, id_col: str = "item_id") -> DataFrame:
    """Give every row, repeated rows included, its own unique 64-bit id.

    The ids depend on partitioning, so the result must be written once (see
    ``cantus.plans.features.assign_ids_job``) before anything reuses it.
    """
    return catalog.select(F.monotonically_increasing_id().alias(id_col), *catalog.columns)


def sample_key(item_id, seed: int) -> F.Column:
    """Sort key of the seeded sample: the hex MD5 of ``'<seed>:<item_id>'``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), item_id.cast("string")))


def sample_items(items: DataFrame, n: int | None = None, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` items: those with the smallest seeded MD5 keys, ties by id.

    The key is a pure function of seed and id, so the sample does not depend on file
    order or partitioning. ``n=None`` keeps every item. The top-``n`` runs over ids alone, as
    a bounded per-partition top-k followed by one merge; texts are not moved to one task.
    """
    if n is None:
        return items
    key = sample_key(F.col("item_id"), seed)
    chosen = items.select("item_id", key.alias("_key")).orderBy("_key", "item_id").limit(n)
    return items.join(chosen, "item_id", "left_semi")


def duplicate_catalog_keys(items: DataFrame) -> DataFrame:
    """Song keys ``(artist, song)`` held by two or more items, compared exactly.

    ``n_texts`` counts distinct cleaned texts through a SHA-256 digest, so only digests,
    not texts, are shuffled.
    """
    return (
        items.groupBy("artist", "song")
        .agg(
            F.countDistinct("item_id").alias("n_items"),
            F.min("item_id").alias("first_item_id"),
            F.countDistinct(F.sha2(F.col("text"), 256)).alias("n_texts"),
        )
        .where(F.col("n_items") >= 2)
    )


def catalog_counts(lyrics: DataFrame, items: DataFrame, vectors: DataFrame, stored: DataFrame) -> DataFrame:
    """One-row run report over the catalog and the two saved serving tables.

    Each figure is a global aggregate; the one-row frames are stacked and folded with
    ``max`` so the report needs no join.
    """
    from cantus.sources.tables import feature_columns

    metrics = [
        "lyrics_rows",
        "tracks",
        "items",
        "vector_rows",
        "zero_vectors",
        "stored_tracks",
        "stored_rows",
    ]

    def one(df: DataFrame, **exprs) -> DataFrame:
        cols = [exprs[m].cast("bigint").alias(m) if m in exprs else F.lit(None).cast("bigint").alias(m) for m in metrics]
        return df.agg(*cols)

    feats = feature_columns(vectors)
    all_zero = None
    for c in feats:
        cond = F.col(c) == 0
        all_zero = cond if all_zero is None else all_zero & cond
    parts = [
        one(lyrics, lyrics_rows=F.count(F.lit(1)), tracks=F.countDistinct("track_id")),
        one(items, items=F.count(F.lit(1))),
        one(vectors, vector_rows=F.count(F.lit(1)), zero_vectors=F.count(F.when(all_zero, 1))),
        one(stored, stored_tracks=F.countDistinct("track_id"), stored_rows=F.count(F.lit(1))),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.agg(*[F.coalesce(F.max(m), F.lit(0)).cast("bigint").alias(m) for m in metrics])


def label_collisions(vectors: DataFrame) -> DataFrame:
    """Display labels carried by two or more distinct ``(artist, song)`` keys.

    ``artist`` and ``song`` are the key of the lowest ``track_id`` with the label, the key
    the label resolves to.
    """
    labelled = vectors.select("track_id", "artist", "song", display_label(F.col("artist"), F.col("song")).alias("label"))
    return (
        labelled.where(F.col("label").isNotNull())
        .groupBy("label")
        .agg(
            F.count_distinct(F.col("artist"), F.col("song")).alias("n_keys"),
            F.count(F.lit(1)).alias("n_tracks"),
            F.min_by(F.struct("artist", "song"), F.col("track_id")).alias("_first"),
        )
        .where(F.col("n_keys") >= 2)
        .select("label", "n_keys", "n_tracks", F.col("_first.artist").alias("artist"), F.col("_first.song").alias("song"))
    )
