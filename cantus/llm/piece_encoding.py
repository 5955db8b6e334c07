"""SentencePiece encoding that keeps track of where every piece comes from, and decoding.

``encode_pieces`` adds two binary columns of little-endian 32-bit integers: ``piece_ids``, the
ids with begin and end marks, and ``piece_ends``, the byte of the original text at which each
piece ends. Pieces follow each other, so a piece starts where the one before it ends.
``decode_pieces`` turns ids back into text.

Texts are normalised as the model demands: the longest entry of its compiled character map that
starts at a position is replaced, and the place it had is noted for every byte it becomes.

Defined results: a null text counts as empty and encodes to the begin and end ids. Rows are
handled one by one, whatever their other columns hold.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField
from sentencepiece import sentencepiece_model_pb2

from cantus.llm.batches import free_name, read_table, with_text_columns

SPACE_MARK = "▁"
#: Words whose pieces a task remembers; it starts anew beyond that.
REMEMBERED_WORDS = 300_000
MODEL_FILE = "piece_bpe_32k.model"


def read_character_map(blob: bytes) -> dict[str, str]:
    """Entries of a compiled character map: its size, a double-array trie, then the replacements."""
    if not blob:
        return {}
    size = int.from_bytes(blob[:4], "little")
    units, values = np.frombuffer(blob, "<u4", size // 4, 4), blob[4 + size :]
    labels = np.arange(256)
    found, todo = {}, [(b"", 0)]
    while todo:
        key, at = todo.pop()
        unit = int(units[at])
        below = at ^ ((unit >> 10) << ((unit & 0x200) >> 6))
        if key and unit & 0x100:
            start = int(units[below]) & 0x7FFFFFFF
            found[key.decode()] = values[start : values.index(b"\0", start)].decode()
        children = (units[below ^ labels[1:]] & 0x800000FF) == labels[1:]
        todo += [(key + bytes([c]), below ^ c) for c in (labels[1:][children]).tolist()]
    return found


class PieceCodec:
    """A SentencePiece model that encodes with alignment to the original bytes."""

    def __init__(self, model_file: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        proto = sentencepiece_model_pb2.ModelProto.FromString(self.model.serialized_model_proto())
        self.rules = proto.normalizer_spec
        self.map = read_character_map(self.rules.precompiled_charsmap)
        self.longest = max(map(len, self.map), default=0)
        first = "".join(sorted({re.escape(k[0]) for k in self.map}))
        self.starts = re.compile(f"[{first}]") if first else None
        pieces = [p.piece for p in proto.pieces]
        self.bytes_of = np.array(
            [0 if self.model.is_control(i) else 1 if self.model.is_byte(i) else len(p.replace(SPACE_MARK, " ").encode()) for i, p in enumerate(pieces)],
            dtype=np.int32,
        )
        #: Words can be encoded one by one if normalising only marks spaces and no piece holds a space after a word.
        self.by_word = (
            not self.map
            and self.rules.add_dummy_prefix
            and self.rules.escape_whitespaces
            and not self.rules.remove_extra_whitespaces
            and not any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", p) for p in pieces)
            and not any(p.type == p.USER_DEFINED for p in proto.pieces)
            and proto.trainer_spec.byte_fallback
        )
        self.known: dict[str, bytes] = {}
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (self.model.bos_id(), self.model.eos_id()))

    def normalize(self, text: str) -> tuple[str, list[int]]:
        """The normalised text, and for each of its characters the original byte where its source ends."""
        parts: list[tuple[str, int]] = []  # characters and the end of their source
        at, done = 0, 0
        sizes = [0, *accumulate(len(c.encode()) for c in text)]
        while at < len(text):
            hit = self.starts.search(text, at) if self.starts else None
            stop = hit.start() if hit else len(text)
            parts += zip(text[at:stop], sizes[at + 1 : stop + 1], strict=True)
            if not hit:
                break
            width = next((n for n in range(self.longest, 0, -1) if text[stop : stop + n] in self.map and stop + n <= len(text)), 0)
            new = self.map[text[stop : stop + width]] if width else text[stop]
            at = stop + max(width, 1)
            parts += [(c, sizes[at]) for c in new]
        if self.rules.remove_extra_whitespaces:
            tidy: list[tuple[str, int]] = []
            for c, done in parts:
                if c != " " or (tidy and tidy[-1][0] != " "):
                    tidy.append((c, done))
            parts = tidy[:-1] if tidy and tidy[-1][0] == " " else tidy
        if self.rules.add_dummy_prefix and parts:
            parts.insert(0, (" ", 0))
        escaped = SPACE_MARK if self.rules.escape_whitespaces else " "
        return "".join(c for c, _ in parts).replace(" ", escaped), [e for _, e in parts]

    def _words(self, text: str) -> list[str]:
        """Runs of spaces with the word after them, each without its first space."""
        if "  " in text or text[0] == " " or text[-1] == " ":
            return [w[1:] for w in re.findall(" +[^ ]*", f" {text}")]
        return text.split(" ")

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """Ids and ends of the pieces of each text, as packed integers."""
        if not self.by_word or any(SPACE_MARK in t for t in texts):
            pairs = [self._encode_aligned(t) for t in texts]
            return [p[0] for p in pairs], [p[1] for p in pairs]
        words = [self._words(t) if t else [] for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = list({w for ws in words for w in ws if w not in self.known} | {""})
        for w, ids in zip(new, self.model.encode(new, num_threads=1), strict=True):
            self.known[w] = np.array(ids, "<u4").tobytes()
        self.known[""] = np.array([self.model.piece_to_id(SPACE_MARK)], "<u4").tobytes()
        get = self.known.__getitem__
        packed = [b"".join((self.begin, *map(get, ws), self.end)) for ws in words]
        ends = []
        for ids in packed:
            covered = np.cumsum(self.bytes_of[np.frombuffer(ids, "<u4")], dtype=np.int32) - 1  # the first space is not in the text
            ends.append(np.maximum(covered, 0, out=covered).astype("<i4", copy=False).tobytes())
        return packed, ends

    def _encode_aligned(self, text: str) -> tuple[bytes, bytes]:
        ids = self.model.encode(text)
        normal, sources = self.normalize(text)
        raw, by_byte = text.encode(), []
        for c, end in zip(normal, sources, strict=True):
            width = len(c.encode())  # the bytes of an unchanged character end one after the other
            by_byte += range(end - width + 1, end + 1) if raw[max(end - width, 0) : end] == c.encode() else [end] * width
        source_of_byte = np.array(by_byte, dtype=np.int32)
        pieces = self.model.encode(text, out_type=str)
        width = [1 if self.model.is_byte(i) else len(p.encode()) for i, p in zip(ids, pieces, strict=True)]
        last = np.cumsum(np.array(width, dtype=np.int64)) - 1
        ends = source_of_byte[last] if ids else np.zeros(0, np.int32)
        ends = np.concatenate([[0], ends, ends[-1:] if ids else [0]]).astype("<i4")
        return self.begin + np.array(ids, "<u4").tobytes() + self.end, ends.tobytes()

    def decode(self, packed: list[bytes]) -> list[str]:
        """The text of each packed id sequence."""
        return [self.model.decode(np.frombuffer(p, "<u4").tolist()) for p in packed]


@lru_cache(maxsize=2)
def load_codec(model_file: str) -> PieceCodec:
    """The codec of a model file; a worker keeps it, and the words it knows, from task to task."""
    return PieceCodec(model_file)


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The kept columns of ``docs`` with ``piece_ids`` and ``piece_ends``."""

    def make() -> Callable[[list[str]], list]:
        codec = load_codec(model_file)
        return lambda texts: [pa.array(x, pa.binary()) for x in codec.encode(texts)]

    ids, ends = free_name(docs, "piece_ids"), free_name(docs, "piece_ends")
    return with_text_columns(docs, [StructField(ids, BinaryType()), StructField(ends, BinaryType())], make, text, keep)


def decode_pieces(encoded: DataFrame, model_file: str, ids: str = "piece_ids") -> DataFrame:
    """Replace the packed ids by ``decoded_text``; ids that are null decode to the empty text."""
    columns = [c for c in encoded.columns if c != ids]
    schema = encoded.select(*(F.col(f"`{c}`") for c in columns)).schema.add("decoded_text", StringType())
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = codec.decode([x or b"" for x in part.column(len(names) - 1).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], names=names)

    return encoded.select(*(F.col(f"`{c}`") for c in columns), F.col(f"`{ids}`")).mapInArrow(run, schema)


def piece_digests(spark: SparkSession, sf_dir: str, model_file: str | None = None) -> DataFrame:
    """Length and checksums of the ids and of the decoded text of every document."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    encoded = encode_pieces(read_table(spark, sf_dir, "documents", "doc_id", "text"), model_file, keep=["doc_id"])
    digest = encoded.select(
        "doc_id",
        (F.length("piece_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("piece_ids", 256).alias("ids_sha256"),
        F.conv(F.hex(F.reverse(F.substring("piece_ends", -4, 4))), 16, 10).cast("long").alias("n_bytes"),
        "piece_ids",
    )
    return decode_pieces(digest, model_file).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded_text", 256).alias("decoded_sha256"), "n_bytes"
    )
