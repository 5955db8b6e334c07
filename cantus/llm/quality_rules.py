"""Quality rules whose limits follow the corpus: quantile sketches per language and source.

Every document gets a few signals (symbols, repetition, capitals, word length). Their
distributions are summarised per language and source in mergeable KLL sketches, and a document
is rejected when a signal lies far outside the middle half of its own group. The fewer documents a
group has, the more the quartiles of its language count, whose sketch is the merge of its sources'.

Defined results: a null or empty text has no words and fails the base rules. Null languages
and sources form groups of their own. Equal rows get equal verdicts, and other columns of the
input, whatever their names, have no effect.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from cantus.config import cut_lineage
from cantus.llm.batches import free_name, read_table, send_if_small, with_text_columns

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
#: Fewest words, and the highest percentage of words inside repeated windows, of any document.
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Signals with their resolution: a group's spread counts as this much at least.
SIGNALS = {
    "symbols_per_word": 0.05,
    "duplicate_line_share": 0.12,
    "repeated_word_share": 0.08,
    "stutter_share": 0.03,
    "capital_share": 0.05,
    "marks_per_word": 0.08,
    "word_length": 0.6,
}
#: Signals that can also be too low.
TWO_SIDED = {"word_length"}
#: How many spreads beyond the quartiles a document may lie.
REACH = 4.0
#: Documents at which a group's own quartiles count as much as those of its language.
HALF_OWN = 200
WHITE_SPACE = " \t\n\v\f\r"
CAPITALS = bytes(range(65, 91))
NO_LETTERS = bytes(b for b in range(256) if not chr(b).isalpha() or b > 127)


def repeated_words(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Two counts per document of words that repeat.

    First the words covered by windows of eight words that occur in the document twice or
    more, then the words equal to the one before them.
    """
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    total = int(sizes.sum())
    flat = np.empty(total, dtype=object)
    flat[:] = list(chain.from_iterable(words))
    doc = np.repeat(np.arange(len(words)), sizes)
    key = pd.factorize(flat)[0].astype(np.int64)
    stutters = np.bincount(doc[1:][(key[1:] == key[:-1]) & (doc[1:] == doc[:-1])], minlength=len(words))
    if total < WINDOW_WORDS:
        return np.zeros(len(words), dtype=np.int64), stutters
    width = 1
    while width < WINDOW_WORDS:  # a window of 2n words is a pair of windows of n words
        key = pd.factorize(key[:-width] * total + key[width:])[0].astype(np.int64)
        width *= 2
    inside = doc[: len(key)] == doc[WINDOW_WORDS - 1 :]
    starts = np.flatnonzero(inside)
    window = pd.factorize(key[starts] * len(words) + doc[starts])[0]
    twice = starts[np.bincount(window)[window] > 1] if len(starts) else starts
    edges = np.bincount(twice, minlength=total + 1) - np.bincount(twice + WINDOW_WORDS, minlength=total + 1)
    covered = np.bincount(doc, weights=np.cumsum(edges)[:total] > 0, minlength=len(words))
    return covered.astype(np.int64), stutters


def _measure() -> Callable[[list[str]], list]:
    def duplicate_lines(text: str) -> tuple[int, int]:
        if "\n" not in text:
            return 0, 1
        lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE)]
        return len(lines) - len(set(lines)), max(len(lines), 1)

    def compute(texts: list[str]) -> list:
        words = [t.encode().split() for t in texts]
        n_words = np.array([len(w) for w in words], dtype=np.int64)
        chars = np.array([len(t) - sum(map(t.count, WHITE_SPACE)) for t in texts], dtype=np.int64)
        symbols = np.array([sum(map(t.count, SYMBOLS)) for t in texts], dtype=np.int64)
        lines = np.array([duplicate_lines(t) for t in texts], dtype=np.int64).reshape(-1, 2)
        repeats, stutters = repeated_words(words)
        latin = [b"".join(w).translate(None, NO_LETTERS) for w in words]
        capitals = np.array([len(b) - len(b.translate(None, CAPITALS)) for b in latin])
        marks = np.array([t.count("!") + t.count("?") for t in texts])
        some = np.maximum(n_words, 1)
        signals = [symbols / some, lines[:, 0] / lines[:, 1], repeats / some, stutters / some]
        signals += [capitals / np.maximum([len(b) for b in latin], 1), marks / some, chars / some]
        return [*map(pa.array, (n_words, chars, symbols, lines[:, 0], repeats)), *(pa.array(s, pa.float64()) for s in signals)]

    return compute


def measure_quality(docs: DataFrame, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """The kept columns of ``docs`` with the counts of COUNTS and the signals of SIGNALS."""
    fields = [StructField(c, LongType()) for c in COUNTS] + [StructField(s, DoubleType()) for s in SIGNALS]
    return with_text_columns(docs, fields, _measure, text, keep)


def fit_limits(measured: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of each signal per ``lang`` and ``source``.

    Sketches are built before the shuffle and merged after it, so a source of any size costs
    one small row per task.
    """
    sketches = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(s).alias(s) for s in SIGNALS)
    )
    by_language = sketches.groupBy(F.col("lang").alias("of_lang")).agg(
        *(F.kll_merge_agg_double(s).alias(f"{s}_all") for s in SIGNALS)
    )

    def limits(signal: str, spread: float) -> list[Column]:
        own = F.col("n") / (F.col("n") + HALF_OWN)

        def quartile(q: float) -> Column:
            quantiles = [F.kll_sketch_get_quantile_double(F.col(c), F.lit(q)) for c in (signal, f"{signal}_all")]
            return own * quantiles[0] + (1 - own) * quantiles[1]

        low, high = quartile(0.25), quartile(0.75)
        reach = REACH * F.greatest(high - low, F.lit(spread))
        least = low - reach if signal in TWO_SIDED else F.lit(float("-inf"))
        return [least.alias(f"{signal}_least"), (high + reach).alias(f"{signal}_most")]

    return sketches.join(by_language, F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        F.col("lang").alias("of_lang"),
        F.col("source").alias("of_source"),
        *chain.from_iterable(limits(s, r) for s, r in SIGNALS.items()),
    )


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents."""
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    within = reduce(Column.__and__, (F.col(s).between(F.col(f"{s}_least"), F.col(f"{s}_most")) for s in SIGNALS))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    judged = measured.join(limits, same, "left")
    return judged.select(*measured.columns, base.alias("base_failed"), (~base & F.coalesce(within, F.lit(True))).alias("kept"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, sf_dir, "documents", "doc_id", "lang", "source", "text")
    measured = cut_lineage(measure_quality(docs, ["doc_id", "lang", "source"]))
    return judge(measured, fit_limits(measured)).select("doc_id", *COUNTS, "base_failed", "kept", "lang", "source", *SIGNALS)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their columns as they are.

    The texts are read twice, once for the limits and once for the verdicts, and stay in place unless the
    limits are too many to be sent to every task.
    """
    row = free_name(docs, "row")
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias(row), "lang", "source", "text")
    limits = cut_lineage(fit_limits(measure_quality(packed, ["lang", "source"])))
    return judge(measure_quality(packed, [row, "lang", "source"]), send_if_small(limits)).filter("kept").select(f"{row}.*")
