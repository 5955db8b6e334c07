"""Find benchmark items that leaked into a corpus, verbatim or slightly changed.

SimHash fingerprints are taken of short windows: all windows of an item, and those of a document
at a stride so small that the unchanged words of any copy hold a whole one. The fingerprints are split
into one block more than the radius, so that two of them within the radius agree in a block and
an index by block finds every such pair. Each pair is then verified by the weighted Jaccard
similarity of five-word shingles; shingles found in many items weigh less.

Defined results: null and empty texts match nothing, nor do items without words. Items shorter
than five words match as a whole. Items with the same text are all reported. Other columns have
no effect.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from cantus.llm.batches import free_name, read_table, with_text_columns
from cantus.llm.word_hashes import hash_words, shingles

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
#: Similarity from which on a span may be similar enough once its ends are moved.
MAY_BE_SIMILAR = 0.5
RADIUS = 3
BLOCK_BITS = 64 // (RADIUS + 1)
#: Items sent to the tasks at once; a larger benchmark is matched in several such blocks.
ITEMS_PER_BLOCK = 50_000
#: Windows whose bits are counted at once.
CHUNK = 1 << 17
MATCHES = ArrayType(
    StructType([StructField("item_id", LongType()), StructField("similarity", DoubleType()), StructField("first_word", LongType())])
)


def window_step(words: int) -> int:
    """Stride for items of a length; windows span three strides.

    A run of ``4 * step - 1`` words holds a whole window wherever the grid starts. A copy that is
    similar enough has such a run without a change: each changed word costs five shingles, so
    changes lie far apart in long items and close to the ends of short ones.
    """
    return 4 if words >= 17 else 2 if words >= 7 else 1


def fingerprints(words: np.ndarray, step: int, every: int) -> np.ndarray:
    """SimHash of the windows of ``3 * step`` words that start at each multiple of ``every``."""
    found = [np.zeros(0, np.uint64)]
    width = 3 * step
    for at in range(0, len(words) - width + 1, CHUNK * every):
        part = words[at : at + (CHUNK - 1) * every + width]
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1)
        if every == step:  # windows are three neighbouring strides
            whole = len(bits) // step
            sums = bits[: whole * step].reshape(whole, step, 64).sum(axis=1, dtype=np.uint16)
            sums = sums[:-2] + sums[1:-1] + sums[2:]
        else:
            total = np.vstack([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
            sums = (total[width:] - total[:-width])[::every]
        found.append(np.packbits(2 * sums > width, axis=1).view(np.uint64).ravel())
    return np.concatenate(found)


@dataclass
class SizeIndex:
    """Fingerprints of all windows of the items of one size, by the value of each block."""

    step: int
    prints: np.ndarray
    item: np.ndarray
    offset: np.ndarray

    def __post_init__(self) -> None:
        self.blocks = []
        for shift in range(0, 64, BLOCK_BITS):
            value = self._block(self.prints, shift)
            order = np.argsort(value, kind="stable")
            self.blocks.append((shift, order, np.searchsorted(value[order], np.arange((1 << BLOCK_BITS) + 1))))

    @staticmethod
    def _block(prints: np.ndarray, shift: int) -> np.ndarray:
        return (prints >> np.uint64(shift)).astype(np.int64) & ((1 << BLOCK_BITS) - 1)

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``prints`` and in the index of all pairs that differ in RADIUS bits at most."""
        pairs = []
        for shift, order, first in self.blocks:
            value = self._block(prints, shift)
            size = first[value + 1] - first[value]
            hit = np.flatnonzero(size)
            size = size[hit]
            left = np.repeat(hit, size)
            right = order[np.repeat(first[value[hit]] - np.cumsum(size) + size, size) + np.arange(len(left))]
            near = np.bitwise_count(prints[left] ^ self.prints[right]) <= RADIUS
            pairs.append((left[near], right[near]))
        return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])


class ItemIndex:
    """A block of benchmark items, ready to be matched against texts."""

    def __init__(self, items: pd.DataFrame) -> None:
        words, sizes = hash_words([t or "" for t in items["text"]])
        self.ids = items["item_id"].tolist()
        self.words = np.split(words, np.cumsum(sizes)[:-1]) if len(sizes) else []
        self.shingles = [np.unique(shingles(w, SHINGLE_WORDS)) for w in self.words]
        seen, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.shingles]), return_counts=True)
        self.seen, self.weight = seen, 1 / (1 + np.log(np.maximum(counts, 1)))
        by_step: dict[int, list[int]] = {}
        for i, w in enumerate(self.words):
            if len(w):
                by_step.setdefault(window_step(len(w)) if len(w) >= 3 else 0, []).append(i)
        self.short = {self.words[i].tobytes(): i for i in by_step.pop(0, [])}
        self.sizes = []
        for step, own in sorted(by_step.items()):
            prints = [fingerprints(self.words[i], step, 1) for i in own]
            counts = [len(p) for p in prints]
            offset = np.concatenate([np.arange(n) for n in counts])
            self.sizes.append(SizeIndex(step, np.concatenate(prints), np.repeat(own, counts), offset))

    def weigh(self, found: np.ndarray) -> np.ndarray:
        """Weights of shingles; those of no item weigh as much as those of one."""
        if not len(self.seen):
            return np.ones(len(found))
        at = np.minimum(np.searchsorted(self.seen, found), len(self.seen) - 1)
        return np.where(self.seen[at] == found, self.weight[at], 1.0)

    def similarity(self, words: np.ndarray, item: int) -> float:
        """Weighted Jaccard similarity of the shingles of some words and of an item."""
        own, other = np.unique(shingles(words, SHINGLE_WORDS)), self.shingles[item]
        both = self.weigh(np.intersect1d(own, other, assume_unique=True)).sum()
        return float(both / (self.weigh(own).sum() + self.weigh(other).sum() - both))

    def best_span(self, words: np.ndarray, at: int, item: int) -> tuple[float, int]:
        """Similarity and first word of the place near ``at`` that is most like an item.

        Words that were put in or left out before or after the matching window move the start or the end
        of a copy, and a change near an end may lie outside it, so both ends are tried further in and out.
        """
        end = min(at + len(self.words[item]), len(words))
        best = self.similarity(words[at:end], item)
        if not MAY_BE_SIMILAR <= best < LEAST_SIMILARITY:
            return best, at
        most = 1 + int((1 - LEAST_SIMILARITY) * len(self.words[item]))
        moved = range(-most, most + 1)
        best, at = max((self.similarity(words[a:end], item), -a) for a in (at + m for m in moved) if 0 <= a < end)
        at = -at
        return max(self.similarity(words[at:e], item) for e in (end + m for m in moved) if at < e <= len(words)), at

    def match(self, texts: list[str]) -> list[list[dict]]:
        """Items found in each text, each at its most similar place."""
        words, sizes = hash_words(texts)
        ends = np.cumsum(sizes)
        best: list[dict[int, tuple[float, int]]] = [{} for _ in texts]
        for index in self.sizes:
            prints = fingerprints(words, index.step, index.step)
            left, right = index.within_radius(prints)
            if not len(left):
                continue
            start, item = left * index.step - index.offset[right], index.item[right]
            text = np.searchsorted(ends, left * index.step, side="right")
            for t, i, at in np.unique(np.stack([text, item, start], axis=1), axis=0).tolist():
                first, last = int(ends[t] - sizes[t]), int(ends[t])
                at = min(max(at, first), max(first, last - len(self.words[i])))
                if best[t].get(i, (0.0, 0))[0] < 1:
                    near, at = self.best_span(words[first:last], at - first, i)
                    at += first
                    if near >= LEAST_SIMILARITY and near > best[t].get(i, (0.0, 0))[0]:
                        best[t][i] = (near, at - first)
        for length in sorted({len(k) // 8 for k in self.short}):
            for t, (a, b) in enumerate(zip(ends - sizes, ends, strict=True)):
                for at in range(a, b - length + 1):
                    i = self.short.get(words[at : at + length].tobytes())
                    if i is not None:
                        best[t].setdefault(i, (1.0, int(at - a)))
        return [[{"item_id": self.ids[i], "similarity": s, "first_word": at} for i, (s, at) in sorted(b.items())] for b in best]


def add_matches(docs: DataFrame, items: DataFrame, name: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The kept columns of ``docs`` with the array ``name`` of the ``items`` (``item_id``, ``text``) each text holds."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    blocks = max(1, -(-items.count() // ITEMS_PER_BLOCK))
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64())]))
    keep = docs.columns if keep is None else keep
    names = []
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()

        def make(part: pd.DataFrame = part) -> Callable[[list[str]], list]:
            index = ItemIndex(part)
            return lambda texts: [pa.array(index.match(texts), kind)]

        last = block == blocks - 1
        columns = [*keep, *names] if last or text in keep else [*keep, *names, text]
        names.append(free_name(docs, f"{name}_{block}"))
        docs = with_text_columns(docs, [StructField(names[-1], MATCHES)], make, text, columns)
    return docs.select(*(F.col(f"`{c}`") for c in keep), (F.concat(*names) if blocks > 1 else F.col(names[0])).alias(name))


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with their columns as they are."""
    name = free_name(docs, "leaks")
    return add_matches(docs, items, name, text).filter(F.size(name) == 0).drop(name)


def leaked_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per document and benchmark item found in it."""
    items = read_table(spark, sf_dir, "benchmark", "item_id", "text")
    docs = read_table(spark, sf_dir, "documents", "doc_id", "text")
    found = add_matches(docs, items, "leaks", keep=["doc_id"]).filter(F.size("leaks") > 0)
    return found.select("doc_id", F.inline("leaks")).select("doc_id", "item_id", "similarity", "first_word")
