"""Packs documents into training sequences of several permitted lengths, by best fit.

Documents are dealt into shards of a bounded number of rows, each packed on its own. Longest first, a document goes
where it leaves the least space; if it fits nowhere, a sequence of the length with the least cost for
each token that it can still receive is opened. In the end each sequence shrinks to the shortest permitted length that
holds its contents. Documents over the longest length are cut into pieces.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bgmart.llm.tokens import encoder, tokenizer_path
from bgmart.llm.words import slices
from bgmart.session import materialize

CAPACITIES = (1024, 2048, 4096, 8192)
#: At this length, attention costs as much as everything that grows with the tokens alone.
EVEN_LENGTH = 16_384
SHARD_ROWS = 500_000


def cost(capacity: int) -> float:
    """What a sequence costs to train on, in tokens of a short one."""
    return capacity * (1 + capacity / EVEN_LENGTH)


def best_fit(sizes: np.ndarray, capacities: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bin of every piece, the piece's start in it, and the final capacity of every bin. No size exceeds the last capacity."""
    order = np.argsort(-sizes, kind="stable")
    bins, starts = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    opened, used, spaces = [], [], [[] for _ in range(capacities[-1] + 1)]
    free = 0  # bit n is set if some bin has n tokens of space
    left = int(sizes.sum())
    for k, size in zip(order.tolist(), sizes[order].tolist()):
        fits = free >> size
        if fits:
            space = size + (fits & -fits).bit_length() - 1
            found = spaces[space].pop()
            if not spaces[space]:
                free ^= 1 << space
        else:
            space = min((c for c in capacities if c >= size), key=lambda c: cost(c) / min(c, left))
            found = len(opened)
            opened.append(space)
            used.append(0)
        bins[k], starts[k] = found, used[found]
        used[found] += size
        left -= size
        if space > size:
            spaces[space - size].append(found)
            free |= 1 << (space - size)
    return bins, starts, np.array(capacities)[np.searchsorted(capacities, used)] if used else np.empty(0, np.int64)


def token_counts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and n_tokens of every row of `documents` (doc_id, text)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(encoder(tokenizer).count(batch["text"]))],
                                             ["doc_id", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(counted, "doc_id long, n_tokens long")


def pack(lengths: DataFrame, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """Places every row of `lengths` (doc_id, n_tokens) into sequences of the ascending `capacities`.

    Returns a row for each piece of a document: doc_id, doc_start (its first token in the document), n_tokens,
    sequence_id, capacity and sequence_start (its first token in the sequence). A document without tokens has one row,
    with n_tokens 0 and no sequence. Repeated rows are packed each on their own.
    """
    longest = capacities[-1]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())]))
        total = rows["n_tokens"].fill_null(0).to_numpy()
        pieces = np.maximum(-(-total // longest), 1)
        row = np.repeat(np.arange(len(total)), pieces)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * longest
        size = np.minimum(total[row] - start, longest)
        full = size > 0
        bins, place, found = best_fit(size[full], capacities)
        columns = np.zeros((3, len(row)), np.int64)
        columns[:, full] = (TaskContext.get().partitionId() << 32) + bins, found[bins], place
        yield from pa.table(
            [rows["doc_id"].take(pa.array(row)), pa.array(start), pa.array(size),
             *(pa.array(x, mask=~full) for x in columns)],
            ["doc_id", "doc_start", "n_tokens", "sequence_id", "capacity", "sequence_start"]).to_batches(100_000)

    shards = max(1, math.ceil(lengths.count() / SHARD_ROWS))
    return lengths.select("doc_id", "n_tokens").repartition(shards, F.xxhash64("doc_id", "n_tokens")).mapInArrow(
        packed, "doc_id long, doc_start long, n_tokens long, sequence_id long, capacity long, sequence_start long")


def pack_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Counts the tokens of every row of `documents` (doc_id, text) and packs them; null texts have none."""
    tokenizer = tokenizer or tokenizer_path("word_bpe_49k.json")
    return pack(materialize(token_counts(documents, tokenizer), "token-counts"))
