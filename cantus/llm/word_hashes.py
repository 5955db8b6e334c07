"""Hashes of the words of many texts at once, without a Python object per word."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_WORD_BYTE = np.ones(256, dtype=bool)
_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased (A-Z) words between white space, and the number of words per text."""
    parts = [t.encode() for t in texts]
    data = np.frombuffer(b" ".join([b"", *parts, b""]), np.uint8)
    inside = _WORD_BYTE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    # A word's hash is the sum of its bytes, each times the power of BASE for its place in the word.
    firsts = np.cumsum(lengths) - lengths
    place = np.ones(lengths.sum(), np.int32)
    place[firsts[1:]] = 1 - lengths[:-1]
    place[:1] = 0
    place = np.cumsum(place, dtype=np.int32)
    powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(lengths.max(initial=1) - 1, BASE, np.uint64)])
    products = powers[place]
    products *= _LOWER[data[inside]]
    hashes = mix(np.add.reduceat(products, firsts)) if len(firsts) else products
    text_ends = np.cumsum([len(p) + 1 for p in parts]) if parts else np.zeros(0, int)
    return hashes, np.diff(np.searchsorted(starts, text_ends, side="right"), prepend=0)


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words; with fewer words, the whole sequence is one run."""
    length = min(length, len(words))
    if not length:
        return words[:0]
    total = np.zeros(len(words) - length + 1, np.uint64)
    for k in range(length):
        total = total * np.uint64(BASE) + words[k : k + len(total)]
    return mix(total + np.uint64(length))
