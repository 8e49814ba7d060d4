"""Characters as 64 symbols, so that n-gram codes index arrays of a fixed size."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa

SYMBOLS = 64
BITS = 6
SPACE = 0
#: Symbols that stand for letters.
LETTERS = slice(1, 55)
#: Classes of punctuation that share a symbol.
MARKS = (".,", ";:", "'\"`", "()[]{}", "-_/\\|", "!?", "#$%&*+=<>@^~")


def _symbol(code: int) -> int:
    c = chr(code).lower()[:1]
    kind = unicodedata.category(c)
    if c.isspace() or kind in ("Cc", "Cf"):
        return SPACE
    if "a" <= c <= "z":
        return 1 + ord(c) - ord("a")
    if kind[0] == "L":  # Latin-1 and Latin Extended letters first, then all other scripts
        return 27 + ord(c) % 20 if ord(c) < 0x250 else 47 + ord(c) % 8
    if kind[0] == "N":
        return 55
    return next((56 + k for k, marks in enumerate(MARKS) if c in marks), 63)


@lru_cache(maxsize=1)
def _table() -> np.ndarray:
    """The symbol of each code point of the first plane; later planes share the last entry."""
    return np.array([_symbol(c) for c in range(0x10000)], dtype=np.uint8)


def to_symbols(texts: pa.Array, gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as symbols on end, each with `gap` spaces before it; also each text's start and length."""
    texts = [x or "" for x in texts.to_pylist()]
    joined = "".join(x for text in texts for x in (" " * gap, text))
    codes = np.frombuffer(joined.encode("utf-32-" + ("le" if sys.byteorder == "little" else "be"), "surrogatepass"),
                          dtype=np.uint32)
    lengths = np.array([len(x) for x in texts], dtype=np.int64)
    return _table()[np.minimum(codes, 0xFFFF)], np.cumsum(lengths + gap) - lengths, lengths


def sums(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each range of values; 0 for empty ranges."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[starts + lengths] - total[starts]
