"""Language identification by error-correcting output codes.

Each language gets a codeword, and one binary classifier per bit predicts that bit from the
frequencies of hashed character trigrams. The codeword with the smallest total loss wins, so a
few wrong bits don't change the answer; a text is flagged ambiguous when the runner-up is close.

Defined results: a null text, or one without a letter, is ``und`` with score 0. Rows without a
language are not learned from. With no labelled row at all, every text is ``und``. Equal texts
get equal answers, and other columns have no effect.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField

from cantus.llm.batches import read_table, with_text_columns
from cantus.llm.logistic import fit_logistic

UNKNOWN = "und"
SLOTS = 4096
#: Rows per language that a model is fitted on, on average; the sample is held by the driver.
ROWS_PER_LANGUAGE = 800
#: Difference of the two smallest losses, per bit, under which an answer is ambiguous.
CLOSE = 0.1
LETTER = re.compile(r"[^\W\d_]")
#: ASCII characters other than letters count as a space.
FOLDED = np.array([c if chr(c).isalpha() else 32 for c in range(128)], dtype=np.uint32)


def trigram_frequencies(texts: list[str]) -> np.ndarray:
    """Square roots of the shares of hashed trigrams, one row per text."""
    lowered = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le"), "<u4").copy()
    plain = codes < 128
    codes[plain] = FOLDED[codes[plain]]
    row = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    slot = (mixed ^ (mixed >> np.uint32(15))) % np.uint32(SLOTS)
    same = row[2:] == row[:-2]
    counts = np.bincount(row[2:][same] * SLOTS + slot[same], minlength=len(texts) * SLOTS).reshape(-1, SLOTS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def make_codewords(languages: int, seed: int = 7) -> np.ndarray:
    """Rows of +1 and -1, far apart: the best of a number of random codes."""
    rng = np.random.default_rng(seed)
    bits = max(15, 4 * int(np.ceil(np.log2(max(languages, 2)))) + 3)
    best, far = None, -1
    for _ in range(200):
        code = rng.choice([-1, 1], size=(languages, bits))
        split = (abs(code.sum(axis=0)) < languages).all() or languages == 1
        apart = (bits - code @ code.T)[np.triu_indices(languages, 1)].min(initial=2 * bits)
        if split and apart > far:
            best, far = code, apart
    return code if best is None else best


@dataclass
class LanguageModel:
    """Languages, their codewords and the weights of the bit classifiers."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and ambiguity flag of each text."""
        if not self.languages or not texts:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        bits = trigram_frequencies(texts) @ self.weights[:-1] + self.weights[-1]
        loss = np.logaddexp(0, -bits[:, None, :] * self.code).sum(axis=2)
        best = loss.argmin(axis=1)
        share = np.exp(loss.min(axis=1, keepdims=True) - loss)
        lettered = np.array([LETTER.search(t) is not None for t in texts])
        two = np.partition(loss, 1, axis=1)[:, :2] if len(self.languages) > 1 else np.array([[0.0, np.inf]] * len(texts))
        names = [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered, strict=True)]
        return names, np.where(lettered, 1 / share.sum(axis=1), 0.0), lettered & (two[:, 1] - two[:, 0] < CLOSE * self.code.shape[1])


def fit_language_model(labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Fit on a bounded sample of the rows of ``labelled`` (``doc_id``, ``text``, ``lang``)."""
    labelled = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((0, 0)))
    wanted = F.create_map(*(F.lit(v) for k, n in sizes.items() for v in (k, min(1.0, rows_per_language / n))))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.filter(draw < wanted[F.col("lang")]).select("lang", "text").toPandas()
    languages = sorted(sizes)
    code = make_codewords(len(languages))
    own = sample["lang"].map(languages.index).to_numpy(dtype=int)
    x = np.vstack([trigram_frequencies([t]) for t in sample["text"]] or [np.zeros((0, SLOTS), np.float32)])
    rarity = 1 / np.maximum(np.bincount(own, minlength=len(languages)), 1)
    weights = fit_logistic(x, code[own] > 0, rarity[own], penalty=1e-6, steps=150, rate=0.2)
    return LanguageModel(languages, code, weights)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The kept columns of ``docs`` with ``lang_pred``, ``score`` and ``ambiguous``."""

    def make() -> Callable[[list[str]], list]:
        def compute(texts: list[str]) -> list:
            names, scores, close = model.predict(texts)
            return [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(close, pa.bool_())]

        return compute

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("ambiguous", BooleanType())]
    return with_text_columns(docs, fields, make, text, keep)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; every fourth one, by checksum of its id, is held out of the fit."""
    docs = read_table(spark, sf_dir, "documents", "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_language_model(docs.filter(~held_out))
    found = identify_languages(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
