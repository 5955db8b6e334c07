"""Toxicity scores that see through disguised spelling.

A disguised word (``1d10t``, ``i d i o t``, ``idiooot``) is a noisy form of a plain one. Each
symbol of it may stand for itself, for a letter it resembles, for a repetition or for filling;
a Viterbi search over these readings finds the most likely plain word under a character
trigram model of the whole corpus. In a run of single letters it also finds the word breaks,
helped by the words that speak for toxicity. The document is then scored from its restored words by
logistic regression on word and word-start features.

Defined results: null and empty texts get the score of a document without telling words. Rows
without a label are not learned from; without both labels present every score is the share of
toxic labels. Equal texts get equal scores, and other columns have no effect.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from cantus.config import cut_lineage
from cantus.llm.batches import read_table, slices, with_text_columns
from cantus.llm.logistic import sigmoid

#: Letters that a symbol may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e",
}
FILLING = set(".-_*~'^ ")
#: Log-probabilities of the ways in which a symbol can be noise.
SWAPPED, REPEATED, FILLED = -1.0, -1.0, -0.5
#: Log-probability that the next word of a run of single letters is a certain telling one.
TELLING = -8.0
#: Character classes of the trigram model: 0 is the word edge, a to z follow, other letters share the rest.
CLASSES = 64
#: A disguised word: look-alikes or filling between letters, or a letter three times in a row.
DISGUISED = re.compile(r"[^\W\d_][^\w\s]*[0-9@$!|+(€.\-_*~^]+[^\W\d_]|^[0-9@$!|+(€]+[^\W\d_]{2}|[^\W\d_]{2}[0-9@$|+€]|([^\W\d_])\1\1")
#: Single letters with a space or filling between them.
SPACED = re.compile(r"(?<!\S)(?:[^\W_][ .\-_*]{1,3})+[^\W_](?![^\s.,!?])")
#: A character more than three times in a row.
STRETCHED = re.compile(r"(.)\1{3,}")
EDGES = ".,;:!?\"'()[]{}%#*&$|<>"
STARTS = (4, 5, 6)
REMEMBERED_WORDS = 300_000
#: Labelled documents that the classifier is fitted on, on average; the driver holds their features.
LABELLED_ROWS = 20_000
#: Documents that must hold a feature before it can speak for toxicity.
LEAST_SEEN = 3
#: How many times more often than in clean documents it must occur in toxic ones.
LEAST_LIFT = 4.0


def letter_class(code: int) -> int:
    """Class of a lower-case character in the trigram model; 0 for anything but letters."""
    if 97 <= code <= 122:
        return code - 96
    return 27 + code % (CLASSES - 27) if code > 127 and chr(code).isalpha() else 0


CLASS_OF = np.array([letter_class(c) for c in range(0x3000)], dtype=np.int64)


def count_trigrams(docs: DataFrame) -> DataFrame:
    """Counts of character-class trigrams over all texts: columns ``trigram`` and ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, 0):
                text = "  ".join(t for t in part.column(0).to_pylist() if t).lower()
                codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
                kind = CLASS_OF[np.minimum(codes, len(CLASS_OF) - 1)]
                total += np.bincount((kind[:-2] * CLASSES + kind[1:-1]) * CLASSES + kind[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["trigram", "n"])

    counts = docs.select("text").mapInArrow(run, "trigram long, n long")
    return counts.groupBy("trigram").agg(F.sum("n").alias("n"))


def fit_characters(docs: DataFrame) -> np.ndarray:
    """Log-probability of each character class after two others, from all texts of ``docs``."""
    counts = np.full(CLASSES**3, 0.01)
    found = count_trigrams(docs).toPandas()  # at most one row per trigram of classes
    counts[found["trigram"].to_numpy(int)] += found["n"].to_numpy(float)
    table = counts.reshape(-1, CLASSES)
    return np.log(table / table.sum(axis=1, keepdims=True)).reshape(CLASSES, CLASSES, CLASSES)


def restore(word: str, model: np.ndarray, telling: dict[str, bool] | None = None) -> str:
    """The most likely plain word behind a disguised one.

    With ``telling``, the starts of telling words and whether each is a whole one, filling may
    also be a word break, and the result may be several words.
    """
    paths = {(0, 0): (0.0, None)}  # last two classes, or start of a telling word: score and linked letters so far
    for c in word.lower():
        kind = letter_class(ord(c))
        readings = [(c, 0.0)] if kind else [(x, SWAPPED) for x in LOOKALIKES.get(c, "")]
        after: dict[tuple[int, int] | str, tuple[float, tuple | None]] = {}
        for state, (score, letters) in paths.items():
            if isinstance(state, str):
                steps = [(state + x, score + cost, (x, letters)) for x, cost in readings if state + x in telling]
                ended = (letter_class(ord(state[-1])), 0), score if telling[state] else -np.inf
            else:
                a, b = state
                steps = [((b, k := letter_class(ord(x))), score + cost + model[a, b, k], (x, letters)) for x, cost in readings]
                if telling and not b:
                    steps += [(x, score + cost + TELLING, (x, letters)) for x, cost in readings if x in telling]
                ended = (b, 0), score + model[a, b, 0]
            if letters and any(x == letters[0] for x, _ in readings):
                steps.append((state, score + REPEATED, letters))
            at_break = letters is not None and letters[0] == " "
            if c in FILLING or not readings:
                steps.append((state, score + (0.0 if at_break else FILLED), letters))
            if telling is not None and c in FILLING and letters and not at_break:
                steps.append((ended[0], ended[1] + FILLED, (" ", letters)))
            for key, value, text in steps:
                if key not in after or value > after[key][0]:
                    after[key] = (value, text)
        paths = after
    ends = [(s + (model[k[0], k[1], 0] if isinstance(k, tuple) else 0.0 if telling[k] else -np.inf), t) for k, (s, t) in paths.items()]
    letters, plain = max(ends, key=lambda end: end[0])[1], []
    while letters:
        plain.append(letters[0])
        letters = letters[1]
    return "".join(reversed(plain))


@dataclass
class ToxicityModel:
    """Character model, feature weights and intercept; remembers the features of common words."""

    characters: np.ndarray
    weights: dict[str, float]
    intercept: float
    known: dict[str, tuple[str, ...]] = field(default_factory=dict)
    telling: dict[str, bool] = field(init=False)

    def __post_init__(self) -> None:
        words = {f[1:] for f, w in self.weights.items() if f[:1] == "=" and w > 0 and f[1:].isalpha()}
        self.telling = {w[:n]: w[:n] in words for w in words for n in range(1, len(w) + 1)}

    def features_of(self, word: str) -> tuple[str, ...]:
        """The word, its restored form and their starts, as far as the model weighs them."""
        plain = {word.strip(EDGES)}
        bare = STRETCHED.sub(r"\1\1\1", word.rstrip(EDGES))
        if DISGUISED.search(bare):
            plain |= {restore(bare, self.characters), restore(bare.lstrip(EDGES), self.characters)}
        found = {f for w in plain if w for f in (f"={w}", *(f"^{w[:n]}" for n in STARTS if len(w) >= n))}
        return tuple(f for f in found if f in self.weights) if self.weights else tuple(found)

    def features(self, text: str) -> set[str]:
        """Features of a whole text."""
        text = text.lower()
        words = set(text.split())
        for run in {m[0] for m in SPACED.finditer(text)}:
            words |= {re.sub(r"[ .\-_*]", "", run), *restore(run, self.characters, self.telling).split()}
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        for w in [w for w in words if w not in self.known]:
            self.known[w] = self.features_of(w)
        return set(chain.from_iterable(map(self.known.__getitem__, words)))

    def score(self, texts: list[str]) -> np.ndarray:
        """Toxicity of each text, from 0 to 1."""
        return sigmoid(np.array([self.intercept + sum(self.weights[f] for f in sorted(self.features(t))) for t in texts]))


def can_speak(yes, no, toxic, clean):
    """Whether a feature occurs clearly more often in toxic documents than in clean ones.

    ``yes`` and ``no`` count the toxic and clean documents that hold it, as arrays or columns;
    ``toxic`` and ``clean`` count all of them.
    """
    return (yes >= LEAST_SEEN) & ((yes + 0.1) * clean > LEAST_LIFT * (no + 0.5) * toxic)


def fit_weights(found: pd.DataFrame, toxic: np.ndarray) -> tuple[dict[str, float], float]:
    """Logistic regression over features that occur clearly more often in toxic documents.

    ``found`` has one row per document position and feature.
    """
    prior = float(np.clip(toxic.mean(), 1e-3, 1 - 1e-3)) if len(toxic) else 0.0
    offset = float(np.log(max(prior, 1e-3) / (1 - prior)))
    if not 0 < toxic.sum() < len(toxic):
        return {}, offset
    feature, names = pd.factorize(found["feature"])
    own = found["row"].to_numpy()
    yes = np.bincount(feature, toxic[own], minlength=len(names))
    no = np.bincount(feature, 1 - toxic[own], minlength=len(names))
    chosen = np.flatnonzero(can_speak(yes, no, toxic.sum(), (1 - toxic).sum()))
    new = np.full(len(names), -1)
    new[chosen] = np.arange(len(chosen))
    use = new[feature] >= 0
    row, col = own[use], new[feature[use]]
    w, b = np.zeros(len(chosen)), offset
    mass = np.bincount(col, minlength=len(chosen))
    for _ in range(400):  # steps scaled by how often each feature occurs
        miss = toxic - sigmoid(b + np.bincount(row, w[col], minlength=len(toxic)))
        w += 0.3 * (np.bincount(col, miss[row], minlength=len(chosen)) - 0.05 * w) / np.sqrt(mass * 4 + 1)
        b += 0.5 * miss.mean()
    return {names[c]: float(x) for c, x in zip(chosen, w, strict=True) if abs(x) > 0.01}, float(b)


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Fit the character model on all of ``docs`` and the classifier on about ``rows`` labelled ones."""
    characters = fit_characters(docs)
    known = labels.filter(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, rows / max(known.count(), 1))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = F.broadcast(known.filter(draw < share))  # about ``rows`` rows of two numbers
    blank = ToxicityModel(characters, {}, 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [sorted(blank.features(t or "")) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.list_(pa.string()))], names=["toxic", "features"])

    chosen = docs.select("doc_id", "text").join(sample, "doc_id").select("toxic", "text").dropDuplicates()
    drawn = chosen.mapInArrow(run, "toxic int, features array<string>")
    numbered = drawn.withColumn("row", F.monotonically_increasing_id())
    numbered = cut_lineage(numbered)
    truth = numbered.select("row", "toxic").toPandas().sort_values("row")
    toxic = truth["toxic"].clip(0, 1).to_numpy(float)
    # Features that can't be chosen stay on the executors.
    single = numbered.select("row", (F.col("toxic") > 0).cast("int").alias("yes"), F.explode("features").alias("feature"))
    counts = single.groupBy("feature").agg(F.sum("yes").alias("yes"), F.sum(1 - F.col("yes")).alias("no"))
    telling = counts.filter(can_speak(F.col("yes"), F.col("no"), float(toxic.sum()), float((1 - toxic).sum()))).select("feature")
    found = single.join(telling, "feature").select("row", "feature").toPandas()
    place = pd.Series(np.arange(len(truth)), index=truth["row"])
    found["row"] = place.reindex(found["row"]).to_numpy() if len(found) else np.zeros(0, int)
    found = found.sort_values(["row", "feature"])
    weights, intercept = fit_weights(found, toxic)
    return ToxicityModel(characters, weights or {"": 0.0}, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The kept columns of ``docs`` with ``score``."""

    def make() -> Callable[[list[str]], list]:
        return lambda texts: [pa.array(model.score(texts), pa.float64())]

    return with_text_columns(docs, [StructField("score", DoubleType())], make, text, keep)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; every fifth one, by checksum of its id, is held out of the labels."""
    docs = read_table(spark, sf_dir, "documents", "doc_id", "text")
    labels = read_table(spark, sf_dir, "labels", "doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out)), keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
