"""Flow A features: whitespace tokens, hashed term counts, IDF and unit-length TF-IDF.

The features are kept in long form (one row per item and slot). The IDF model has at most
``num_features`` rows, a bound fixed by the parameter, so it is broadcast; per-item norms
are windows over ``item_id`` and reuse the items' hash partitioning.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cantus.functions.stopwords import spark_english_stop_words
from cantus.functions.text import remove_words, split_whitespace

#: Default number of hash slots.
NUM_FEATURES = 5000


def tokenize_whitespace(items: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """``item_id, tokens``: lower-cased text split at single ASCII white space, stop words removed.

    Empty tokens between adjacent separators are kept; punctuation stays attached.
    Stop words are matched ignoring case; ``None`` uses Spark ML's English list.
    """
    words = stop_words if stop_words is not None else spark_english_stop_words()
    lowered = sorted({w.lower() for w in words})
    return items.select("item_id", remove_words(split_whitespace(F.col("text")), lowered).alias("tokens"))


def hashed_tf(items: DataFrame, num_features: int = NUM_FEATURES, stop_words: list[str] | None = None) -> DataFrame:
    """``item_id, slot, count``: each item's flow A tokens counted into hash slots.

    Different tokens in one slot add up; an item without tokens has no rows. ``items`` has
    one row per item, so each is counted in place, without a shuffle.
    """
    words = stop_words if stop_words is not None else spark_english_stop_words()
    tokens = F.coalesce(split_whitespace(F.col("text")), F.array().cast("array<string>"))
    # The tokens are in lower case already, so stop words need no further folding.
    remover = StopWordsRemover(
        inputCol="tokens", outputCol="kept", stopWords=sorted({w.lower() for w in words}), caseSensitive=True
    )
    hasher = HashingTF(inputCol="kept", outputCol="hashed", numFeatures=num_features)
    counted = hasher.transform(remover.transform(items.select("item_id", tokens.alias("tokens"))))
    entries = counted.select("item_id", F.unwrap_udt("hashed").alias("h")).select(
        "item_id", F.explode(F.arrays_zip("h.indices", "h.values")).alias("e")
    )
    return entries.select("item_id", F.col("e.indices").alias("slot"), F.col("e.values").cast("bigint").alias("count"))


def fit_idf(counts: DataFrame, n_items: int) -> DataFrame:
    """``slot, doc_freq, idf`` with ``idf = ln((N + 1) / (doc_freq + 1))``.

    ``n_items`` counts every item, including items without tokens. The result has at
    most ``num_features`` rows.
    """
    return (
        counts.groupBy("slot")
        .agg(F.count(F.lit(1)).alias("doc_freq"))
        .select(
            F.col("slot").cast("int").alias("slot"),
            "doc_freq",
            F.log((F.lit(float(n_items)) + 1.0) / (F.col("doc_freq") + 1.0)).alias("idf"),
        )
    )


def unit_rows(weighted: DataFrame, key: str, feature: str, raw: str = "raw") -> DataFrame:
    """Divide each item's raw weights by their Euclidean norm; zero weights get no row."""
    nonzero = weighted.where(F.col(raw) != 0)
    norm = F.sqrt(F.sum(F.col(raw) * F.col(raw)).over(Window.partitionBy(key)))
    return nonzero.select(key, feature, (F.col(raw) / norm).alias("weight"))


def hashed_tfidf(counts: DataFrame, idf: DataFrame) -> DataFrame:
    """``item_id, slot, weight``: ``count * idf`` scaled to unit length per item.

    A slot with idf 0 gets no row, and an item whose weights are all zero has none: it is
    a zero vector.
    """
    weighted = counts.join(F.broadcast(idf.select("slot", "idf")), "slot").select(
        "item_id", "slot", (F.col("count") * F.col("idf")).alias("raw")
    )
    return unit_rows(weighted, "item_id", "slot")


def fit_transform_hashed(items: DataFrame, num_features: int = NUM_FEATURES) -> tuple[DataFrame, DataFrame]:
    """Fit the IDF on ``items`` and apply it to the same items: ``(features, idf)``."""
    from cantus.config import cut_lineage

    n_items = items.count()
    counts = cut_lineage(hashed_tf(items, num_features))
    idf = fit_idf(counts, n_items)
    return hashed_tfidf(counts, idf), idf
