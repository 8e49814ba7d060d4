"""Benchmark contamination by greedy string tiling.

Documents and benchmark items that share a run of MIN_WORDS words are compared by tiling: the longest runs of
words that both hold are marked first and never overlap, so an item is found
even if its parts were put in another order. Runs are found by rolling hashes (Karp-Rabin) of falling
length. A document is contaminated if its tiles cover COVERAGE of an item's words.

The benchmark is read in blocks of a fixed size. Each block travels to all documents, which never move.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bgmart.llm.words import hash_words, shingle, slices

MIN_WORDS = 5
COVERAGE = 0.6
#: Characters of benchmark text that go out at once.
BLOCK_CHARACTERS = 16_000_000


def _windows(words: np.ndarray, free: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of all runs of `size` words of which none is marked."""
    if len(words) < size:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    marked = np.concatenate([[0], np.cumsum(~free)])
    starts = np.flatnonzero(marked[size:] == marked[:-size])
    return starts, shingle(words, size)[starts]


def tile(item: np.ndarray, document: np.ndarray) -> int:
    """How many words of `item` lie in tiles: non-overlapping common runs of MIN_WORDS words or more, longest first."""
    free_item, free_document = np.ones(len(item), bool), np.ones(len(document), bool)
    size = max(MIN_WORDS, min(len(item), len(document)))
    while True:
        at_item, wanted = _windows(item, free_item, size)
        at_document, found = _windows(document, free_document, size)
        wanted, first = np.unique(wanted, return_index=True)
        place = np.minimum(np.searchsorted(wanted, found), max(len(wanted) - 1, 0))
        hit = wanted[place] == found if len(wanted) else np.zeros(len(found), bool)
        if not hit.any():
            if size == MIN_WORDS:
                return int((~free_item).sum())
            size = max(MIN_WORDS, size // 2)
            continue
        i, j = at_item[first[place[hit]]], at_document[hit]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(i) != 1) | (np.diff(j) != 1)]))
        runs = np.diff(np.append(new, len(i))) + size - 1  # windows that follow each other are one longer run
        for k in np.argsort(-runs, kind="stable"):
            a, b, n = i[new[k]], j[new[k]], runs[k]
            if free_item[a:a + n].all() and free_document[b:b + n].all():
                free_item[a:a + n] = free_document[b:b + n] = False


def _blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """Benchmark items as word hashes, block by block: item ids, words and where each item's words start."""
    benchmark = benchmark.select("item_id", "text").where("text is not null")
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_CHARACTERS))
    for k in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).distinct().toArrow()
        words, first = hash_words(rows["text"].combine_chunks())
        items = [words[a:b] for a, b in zip(first[:-1], first[1:])]
        seeds = [shingle(x, MIN_WORDS) if len(x) >= MIN_WORDS else x[:0] for x in items]
        owner = np.repeat(np.arange(len(items)), [len(x) for x in seeds])
        seeds = np.concatenate([*seeds, np.empty(0, np.uint64)])
        order = np.argsort(seeds, kind="stable")
        yield benchmark.sparkSession.sparkContext.broadcast(
            (rows["item_id"].to_pylist(), items, seeds[order], owner[order]))


def matches(block: Broadcast, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
    """Row, item id and coverage of every contaminated text."""
    ids, items, seeds, owner = block.value
    if not len(seeds):
        return
    words, first = hash_words(texts)
    if len(words) < MIN_WORDS:
        return
    runs = shingle(words, MIN_WORDS)  # those across two texts are left out below
    hits = np.flatnonzero(seeds[np.minimum(np.searchsorted(seeds, runs), len(seeds) - 1)] == runs)
    rows = np.searchsorted(first, hits, side="right") - 1
    inside = hits + MIN_WORDS <= first[rows + 1]
    hits, rows = hits[inside], rows[inside]
    for row in np.unique(rows):
        shared = np.unique(runs[hits[rows == row]])
        low, high = np.searchsorted(seeds, shared), np.searchsorted(seeds, shared, side="right")
        for k in sorted({int(x) for a, b in zip(low, high) for x in owner[a:b]}):
            covered = tile(items[k], words[first[row]:first[row + 1]]) / len(items[k])
            if covered >= COVERAGE:
                yield int(row), ids[k], covered


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every contaminated document of `documents` (doc_id, text) with each item of `benchmark` (item_id, text) in it.

    Returns doc_id, item_id and coverage, the share of the item's words in tiles. Null texts match nothing, nor do
    items of fewer than MIN_WORDS words, which chance alone would find. Equal items count once; documents that repeat
    are reported each time.
    """
    found = None
    for block in _blocks(benchmark):
        def compared(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                pairs = list(matches(block, batch["text"]))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array([x[0] for x in pairs], pa.int64())),
                     pa.array([x[1] for x in pairs], pa.int64()), pa.array([x[2] for x in pairs], pa.float64())],
                    ["doc_id", "item_id", "coverage"])

        part = documents.select("doc_id", "text").mapInArrow(compared, "doc_id long, item_id long, coverage double")
        found = part if found is None else found.unionByName(part)
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `documents` that hold no benchmark item, with all their columns."""
    schema = documents.schema
    for block in _blocks(benchmark):
        def clean(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                keep = np.ones(len(batch), dtype=bool)
                keep[[x[0] for x in matches(block, batch["text"])]] = False
                yield batch.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, schema)
    return documents
