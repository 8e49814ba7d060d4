"""Vectorised word and shingle hashing over the UTF-8 bytes of many texts at once.

A word is a maximal run of bytes other than ASCII white space (space, tab, line
feed, vertical tab, form feed, carriage return), with A-Z lower-cased. Nulls
and texts of white space only have no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled on its own.
SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1  # an odd base has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)

WORD_BYTE = np.ones(256, dtype=bool)
WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False
#: What each byte adds to its word's hash, never zero: as it is, and with A-Z lower-cased.
EXACT = np.arange(1, 257, dtype=np.uint64)
FOLDED = EXACT.copy()
FOLDED[0x41:0x5B] = EXACT[0x61:0x7B]


def slices(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cuts Arrow batches so that a slice's texts take SLICE_BYTES at most, or it has one row."""
    for batch in batches:
        texts = batch[column].cast(pa.large_binary())
        sizes = np.frombuffer(texts.buffers()[1], dtype=np.int64, count=len(texts) + texts.offset + 1)[texts.offset:]
        start = 0
        while start < len(batch):
            end = int(np.searchsorted(sizes, sizes[start] + SLICE_BYTES, side="right")) - 1
            end = min(max(end, start + 1), len(batch))
            yield batch.slice(start, end - start)
            start = end


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    """base**0 ... base**(2**bits - 1) modulo 2**64."""
    out = np.ones(1, dtype=np.uint64)
    for k in range(bits):
        out = np.concatenate([out, out * np.uint64(pow(base, 1 << k, 1 << 64))])
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits; one-to-one."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts on end, and the offsets of each text in them (one more than texts)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64, count=len(texts) + texts.offset + 1)[texts.offset:]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray = WORD_BYTE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (one more than texts)."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = word_byte[data]
    starts_here = inside.copy()
    starts_here[1:] &= ~inside[:-1]
    ends_here = np.zeros(len(data) + 1, dtype=bool)
    ends_here[1:] = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]  # a text's end also ends its last word
    cut = edges[(edges > 0) & inside[edges]]
    cut = cut[inside[cut - 1]]
    starts_here[cut] = ends_here[cut] = True
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here)
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts, and the index of each text's first word."""
    data, offsets = utf8_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    return hash_spans(data, starts, ends), first


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = FOLDED) -> np.ndarray:
    """Polynomial hashes of byte ranges, read off one running sum over the bytes."""
    bits = (max(SLICE_BYTES, len(data)) - 1).bit_length()
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * _powers(BASE, bits)[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * _powers(INVERSE, bits)[starts])


def shingle(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` words; shorter sequences give one hash of the whole, empty ones none."""
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    out = np.full(n, min(size, len(words)), dtype=np.uint64)
    for k in range(min(size, len(words))):
        out = out * np.uint64(BASE) + words[k:k + n]
    return mix(out)
