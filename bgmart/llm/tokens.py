"""Token ids of many texts at once, by a public tokenizer file."""

from __future__ import annotations

import os
import sys

import numpy as np
import pyarrow as pa

from bgmart.llm.held import held
from bgmart.llm.words import EXACT, FOLDED, hash_spans, utf8_bytes, word_spans

#: Words that an encoder remembers before it starts anew.
REMEMBERED_WORDS = 2_000_000
_PROBE = "Ab  c,\tdé'S 12\nab"


def tokenizer_path(name: str) -> str:
    """A file of the tokenizer folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts without special tokens around them.

    Where a tokenizer drops white space and case, the ids of a text are those of its words on end. Each
    distinct word is then encoded once and looked up by its hash; otherwise texts are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = self._ids([_PROBE])[0] == sum(self._ids(_PROBE.lower().split()), [])
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.keys, self.at, self.size = (np.empty(0, t) for t in (np.uint64, np.int64, np.int64))
        self.pool = np.empty(0, np.uint32)

    def _slots(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where each word of all texts is remembered, and the index of each text's first word."""
        data, offsets = utf8_bytes(texts)
        starts, ends, first = word_spans(data, offsets)
        # Special tokens keep their case, so texts that may hold any are looked up as they are.
        special = b"<|" in data.tobytes()
        keys = hash_spans(data, starts, ends, EXACT if special else FOLDED) ^ np.uint64(special)
        keys, example, inverse = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED_WORDS:
            self._forget()
        place = np.searchsorted(self.keys, keys)
        new = np.flatnonzero(np.append(self.keys, np.uint64(0))[place] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            found = self._ids([data[starts[k]:ends[k]].tobytes().decode() for k in example[new]])
            size = np.array([len(x) for x in found], dtype=np.int64)
            at = len(self.pool) + np.cumsum(size) - size
            self.pool = np.concatenate([self.pool, np.fromiter((i for x in found for i in x), np.uint32, size.sum())])
            self.at, self.size = np.insert(self.at, place[new], at), np.insert(self.size, place[new], size)
            self.keys = np.insert(self.keys, place[new], keys[new])
            place = np.searchsorted(self.keys, keys)
        return place[inverse], first

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts on end, and how many each has. Nulls have none."""
        if not self.by_word:
            found = self._ids([x or "" for x in texts.to_pylist()])
            size = np.array([len(x) for x in found], dtype=np.int64)
            return np.fromiter((i for x in found for i in x), np.uint32, size.sum()), size
        slots, first = self._slots(texts)
        size = self.size[slots]
        total = np.concatenate([[0], np.cumsum(size)])
        place = np.repeat(self.at[slots] - total[:-1], size) + np.arange(total[-1])
        return self.pool[place], np.diff(total[first])

    def count(self, texts: pa.Array) -> np.ndarray:
        """How many ids each text has."""
        if not self.by_word:
            return self.encode(texts)[1]
        slots, first = self._slots(texts)
        return np.diff(np.concatenate([[0], np.cumsum(self.size[slots])])[first])


def encoder(path: str) -> Encoder:
    """The encoder that all tasks of a Python worker share."""
    return held(sys.intern(path), Encoder)  # equal paths of different tasks become one object
