"""Token ids of a corpus in ORC files that can be read in parallel and pruned by document.

Documents are written in ascending ``doc_id`` order. ORC stores the ids run-length encoded in
stripes; its row indexes and the Bloom filter on ``doc_id`` let a reader skip all stripes but
those of the documents it wants. Each row knows its file's number in the order and the tokens
before it in that file, so the place of a document in the whole token stream follows from one
total per file.

Defined results: a null text counts as empty and holds only the end id. Null ids of documents
come first. Repeated rows are written as often as they occur. Other columns are ignored.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cantus.config import cut_lineage, output_path
from cantus.llm.batches import read_table, send_if_small, slices

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
#: Rules of a tokenizer that lowers letters and splits words into runs of letters, single digits and runs of signs.
LOWERED = {
    "type": "Sequence",
    "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}],
}
SPLIT = {
    "type": "Sequence",
    "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ],
}
#: Characters up to the end of the Latin letters, without the white space among them that words may hold.
LATIN = "\x00-\x84\x86-\x9f\xa1-\u024f"
LETTERS, NUMBERS = ("".join(c for c in map(chr, range(0x250)) if unicodedata.category(c)[0] == kind and c == c.lower()) for kind in "LN")
is_latin = re.compile(f"[{LATIN}]+").fullmatch
#: The pieces into which these rules split a lower-case Latin word.
PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{NUMBERS}]|[^{LETTERS}{NUMBERS}]+").findall
#: The characters that stand for bytes in the vocabulary: printable ones for themselves, the others from 256 on.
SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in SHOWN)}
#: Words whose ids a worker remembers; it starts anew beyond that.
REMEMBERED_WORDS = 400_000
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


class KnownWords(dict):
    """Packed ids of words without white space, worked out when a word is first looked up.

    Most new words are known ones with other capitals, digits or signs around them. If the tokenizer splits words
    by the rules :data:`LOWERED` and :data:`SPLIT`, Latin ones are put together from their pieces.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        rules = json.loads(tokenizer.to_str())
        self.added = [t["content"].lower() for t in rules["added_tokens"]]
        self.in_pieces = (rules["normalizer"], rules["pre_tokenizer"], rules["post_processor"]) == (LOWERED, SPLIT, None)

    def _encode(self, word: str) -> bytes:
        lower = word.lower()
        if self.in_pieces and is_latin(lower) and (lower == word or is_latin(word)) and not any(t in lower for t in self.added):
            pieces = PIECES(lower)
            if pieces != [word]:
                return b"".join([self[p.encode()] for p in pieces])
            if word.isalpha():
                shown = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
                return array("i", [t.id for t in self.model.tokenize(shown)]).tobytes()
        return array("i", self.tokenizer.encode([word], is_pretokenized=True, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        ids = self[word] = self._encode(word.decode())
        return ids


class WordEncoder:
    """Encodes texts word by word, which gives the same ids when the tokenizer splits at white space."""

    def __init__(self, tokenizer_file: str) -> None:
        self.known = KnownWords(Tokenizer.from_file(tokenizer_file))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed 32-bit integers, the end id last."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        end = np.array([END_ID], "<i4").tobytes()
        return [b"".join(map(self.known.__getitem__, t.encode().split())) + end for t in texts]


@lru_cache(maxsize=2)
def load_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of a tokenizer file; a worker keeps it from task to task."""
    return WordEncoder(tokenizer_file)


def tokenize_in_order(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Documents in ascending order with their ids, file number and tokens before them in the file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file_no, before = load_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, 1):
                packed = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                stops = np.cumsum([0, *(len(p) // 4 for p in packed)])
                ids = pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))
                files = pa.array(np.full(len(packed), file_no, np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), files, pa.array(before + stops[:-1]), pa.array(np.diff(stops)), ids],
                    names=["doc_id", "file_no", "before", "n_tokens", "ids"],
                )
                before += int(stops[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(run, "doc_id long, file_no int, before long, n_tokens long, ids array<int>")


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Write the tokens of ``docs`` to the new folder ``path``."""
    tokenize_in_order(docs, tokenizer_file).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a token folder with ``start``, the tokens of all documents before each.

    ``doc_ids`` restricts the reading to the stripes that may hold these documents.
    """
    rows = spark.read.orc(path)
    totals = rows.groupBy("file_no").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select(F.col("file_no").alias("of_file"), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))
    if doc_ids is not None:
        rows = rows.filter(F.col("doc_id").isin(doc_ids))
    firsts = send_if_small(cut_lineage(firsts))
    placed = rows.join(firsts, rows.file_no == firsts.of_file)
    return placed.select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace the ids by their checksum as little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(3)
            stops = np.asarray(ids.offsets) - ids.offsets[0].as_py() if len(ids) else [0]
            flat = memoryview(np.asarray(ids.flatten(), dtype="<i4")).cast("B")
            sums = [zlib.crc32(flat[4 * a : 4 * b]) for a, b in zip(stops[:-1], stops[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    return tokens.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_digests(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token files of all documents, read them back and return place, size and checksum."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    path = output_path(spark, f"token_files/{uuid.uuid4().hex}")
    write_token_files(read_table(spark, sf_dir, "documents", "doc_id", "text"), tokenizer_file, path)
    return token_checksums(read_token_files(spark, path))
