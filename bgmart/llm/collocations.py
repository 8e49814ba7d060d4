"""Phrases whose words occur together more often than apart.

Phrases are counted level by level. The frequent symbols of a level (first words, then phrases) are ranked
by frequency, and pairs of neighbouring symbols are counted: a pair of two overlapping phrases is a phrase
of one word more. Pairs of very frequent symbols fall into tiles of a table of ranks, which are counted by
address; the others are counted by sorting. The frequent pairs are the symbols of the next level.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bgmart.llm.held import held
from bgmart.llm.tables import materialize
from bgmart.llm.words import BASE, hash_spans, mix, slices, utf8_bytes, word_spans

LONGEST, LEAST_COUNT, REPORTED = 5, 100, 2000
NO_LANGUAGE = "und"

#: Symbols that get a rank, by frequency; rarer ones are known by a filter of FILTER_BITS bits.
RANKED = 1 << 20
FILTER_BITS = 1 << 26
#: Ranks on each side of a tile, and tiles on each side of the table. Tiles that hold fewer pairs are counted by sorting.
TILE, TILES, DENSE = 512, 8, 1 << 14
#: Pairs that a task gathers before it counts them.
GATHERED = 1 << 21

BREAK = np.zeros(256, dtype=bool)
BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
IN_WORD = ~BREAK
IN_WORD[[0x20, 0x09]] = False
#: Set in every key, so that no key is also a rank.
KEY = np.uint64(1 << 63)


class Texts(NamedTuple):
    """The words of many texts on end: bytes, spans, the number of the piece that each is in, and keys by language and word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    piece: np.ndarray
    row: np.ndarray
    keys: np.ndarray


def read_words(texts: pa.Array, langs: pa.Array) -> Texts:
    data, offsets = utf8_bytes(texts)
    starts, ends, first = word_spans(data, offsets, IN_WORD)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    piece = np.cumsum(BREAK[data])[starts] + row if len(starts) else row  # grows with each break and each text
    codes = langs.dictionary_encode()
    salts = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little")
                      for x in codes.dictionary.to_pylist()], dtype=np.uint64)
    return Texts(data, starts, ends, piece, row, mix(hash_spans(data, starts, ends) ^ salts[np.asarray(codes.indices)][row]) | KEY)


def join_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The keys of pairs of symbols."""
    return mix(left * np.uint64(BASE) + right) | KEY


def word_counts(documents: DataFrame) -> DataFrame:
    """How often each word occurs in each language: lang, word, n."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text = read_words(batch["text"], batch["lang"])
            _, example, n = np.unique(text.keys, return_index=True, return_counts=True)
            size = (text.ends - text.starts)[example]
            ends = np.cumsum(size)
            letters = text.data[np.repeat(text.starts[example] - (ends - size), size) + np.arange(size.sum())]
            letters = np.where((letters >= 0x41) & (letters <= 0x5A), letters + 0x20, letters).astype(np.uint8)
            words = pa.LargeStringArray.from_buffers(
                len(n), pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(letters))
            yield pa.RecordBatch.from_arrays(
                [batch["lang"].take(pa.array(text.row[example])), words.cast(pa.string()), pa.array(n)], ["lang", "word", "n"])

    return documents.mapInArrow(counted, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def with_keys(words: DataFrame) -> DataFrame:
    """The rows of `words` (lang, word, n) with the key of each word."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("key", pa.array(read_words(batch["word"], batch["lang"]).keys.view(np.int64)))

    return words.select("lang", "word", "n").mapInArrow(keyed, "lang string, word string, n long, key long")


class Symbols(NamedTuple):
    """The frequent symbols of a level: keys in the order of their ranks, and a filter that lets all rarer ones pass."""

    ranked: np.ndarray
    rarer: np.ndarray | None


class Ranks:
    """Finds the ranks of keys."""

    def __init__(self, symbols: Symbols):
        self.ranked, self.rarer = symbols
        self.order = np.argsort(self.ranked).astype(np.int32)
        self.keys = self.ranked[self.order]
        # Keys are spread evenly, so their leading bits lead near their place.
        self.bits = max(1, len(self.keys).bit_length())
        self.near = np.searchsorted(self.keys, np.arange(1 << self.bits, dtype=np.uint64) << np.uint64(64 - self.bits)).astype(np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each key or -1, and whether it may be frequent."""
        rank = np.full(len(keys), -1, dtype=np.int32)
        left = np.arange(len(keys))
        at = self.near[(keys >> np.uint64(64 - self.bits)).astype(np.int64)]
        while len(left):
            inside = at < len(self.keys)
            left, at = left[inside], at[inside]
            here, wanted = self.keys[at], keys[left]
            same = here == wanted
            rank[left[same]] = self.order[at[same]]
            later = here < wanted
            left, at = left[later], at[later] + 1
        known = rank >= 0
        if self.rarer is not None:
            slot = keys & np.uint64(FILTER_BITS - 1)
            known |= (self.rarer[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
        return rank, known


def frequent_symbols(found: DataFrame) -> Symbols:
    """The symbols of `found` (key, n) for the tasks that count pairs of them; of a bounded size."""
    ranked = found.orderBy(F.desc("n"), "key").limit(RANKED).select("key", "n").toArrow()
    keys = np.asarray(ranked["key"]).view(np.uint64)
    if len(keys) < RANKED:
        return Symbols(keys, None)
    last = ranked.slice(len(keys) - 1).to_pylist()[0]
    slot = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1))
    rarer = found.where((F.col("n") < last["n"]) | ((F.col("n") == last["n"]) & (F.col("key") > last["key"]))).groupBy(
        F.shiftright(slot, 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    bits[np.asarray(rarer["word"])] = np.asarray(rarer["bits"]).view(np.uint64)
    return Symbols(keys, bits)


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of ranks (left, right) and how often each occurs."""
    side = TILE * TILES
    tile = np.where((left < side) & (right < side), left // TILE * TILES + right // TILE, TILES * TILES)
    held_in = np.bincount(tile, minlength=TILES * TILES + 1)
    found = []
    for k in np.flatnonzero(held_in[:-1] >= DENSE):
        here = tile == k
        row, column = divmod(int(k), TILES)
        table = np.bincount((left[here] - row * TILE) * TILE + right[here] - column * TILE)
        cell = np.flatnonzero(table)
        found.append((cell // TILE + row * TILE, cell % TILE + column * TILE, table[cell]))
    rest = (held_in < DENSE)[tile] | (tile == TILES * TILES)
    pairs, n = np.unique(left[rest].astype(np.int64) << 32 | right[rest], return_counts=True)
    found.append((pairs >> 32, pairs & 0xFFFFFFFF, n))
    return tuple(np.concatenate(x) for x in zip(*found))


def frequent_pairs(documents: DataFrame, found: DataFrame, size: int, least: int) -> DataFrame:
    """Phrases of `size` words that occur `least` times: key, left, right (the phrases of one word less in them, in `found`), n.

    Until they are summed up, pairs are of ranks where there are any, which take less room than keys.
    """
    shared = documents.sparkSession.sparkContext.broadcast(frequent_symbols(found))

    def rows(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (left, right, n)], ["left", "right", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = held(shared.value, Ranks)
        gathered: list = []

        def tally() -> pa.RecordBatch:
            found = rows(*count_pairs(*map(np.concatenate, zip(*gathered))))
            gathered.clear()
            return found

        for batch in slices(batches, "text"):
            text = read_words(batch["text"], batch["lang"])
            keys = text.keys
            for _ in range(size - 2):
                keys = join_keys(keys[:-1], keys[1:])
            rank, known = ranks.find(keys)
            whole = text.piece[size - 1:] == text.piece[:max(0, len(text.piece) - size + 1)]
            both = np.flatnonzero(known[:-1] & known[1:] & whole)
            ranked = (rank[both] >= 0) & (rank[both + 1] >= 0)
            gathered.append((rank[both[ranked]], rank[both[ranked] + 1]))
            others = both[~ranked]
            if len(others):
                _, example, n = np.unique(join_keys(keys[others], keys[others + 1]), return_index=True, return_counts=True)
                code = np.where(rank >= 0, rank, keys.view(np.int64))
                yield rows(code[others[example]], code[others[example] + 1], n)
            if sum(len(x) for x, _ in gathered) >= GATHERED:
                yield tally()
        if gathered:
            yield tally()

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked = shared.value.ranked.view(np.int64)
        for batch in batches:
            codes = [np.asarray(batch[side]) for side in ("left", "right")]
            left, right = (np.where(x < 0, x, ranked[np.maximum(x, 0)]) for x in codes)
            key = join_keys(left.view(np.uint64), right.view(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (key, left, right)), batch["n"]], ["key", "left", "right", "n"])

    pairs = documents.mapInArrow(counted, "left long, right long, n long").groupBy("left", "right").agg(F.sum("n").alias("n"))
    return pairs.where(F.col("n") >= least).mapInArrow(keyed, "key long, left long, right long, n long")


def _extend(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """Phrases from pairs of the overlapping phrases in `found`, with the counts of their first and of their last words."""
    left, right = (found.select(F.col("key").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in ("lang", "phrase", "firsts", "lasts")])
                   for side in ("left", "right"))
    return pairs.join(left, "left").join(right, "right").select(
        "key", "left", "right", "n", F.col("left_lang").alias("lang"),
        F.concat_ws(" ", "left_phrase", F.substring_index("right_phrase", " ", -1)).alias("phrase"),
        F.array_append("left_firsts", F.col("n")).alias("firsts"), F.array_append("right_lasts", F.col("n")).alias("lasts"))


def _weakest_cut(size: int) -> Column:
    """The cut of a phrase with the lowest score: score, k (words before the cut), l and r."""
    def cut(k: int) -> Column:
        part, rest = F.col("firsts")[k - 1], F.col("lasts")[size - k - 1]
        n, total, left, right = (x.cast("decimal(18,0)") for x in (F.col("n"), F.col("total"), part, rest))
        score = F.call_function("div", n * total * F.lit(1000).cast("decimal(4,0)"), left * right)
        return F.struct(score.alias("score"), F.lit(k).alias("k"), part.alias("l"), rest.alias("r"))

    return F.array_min(F.array(*[cut(k) for k in range(1, size)]))


def collocations(documents: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, reported: int = REPORTED) -> DataFrame:
    """The phrases of `documents` (text, lang) that hold together best in each language.

    Words lie between spaces, tabs and the characters .,;:!? or line ends, over which no phrase runs; A-Z are
    lower-cased. A phrase has 2 to `longest` words and occurs `least` times. Cut in two, its score is the count
    of the phrase times that of all words in the language, divided by the counts of both parts, in thousandths;
    its weakest cut counts. Phrases that occur only within one longer phrase are left out. Returns the first `reported`
    of each language: lang, rank, phrase, a (count), l and r (counts of the parts), n (words in the language), score.
    Null texts have no words, a null lang is "und", and rows that repeat count each time. Other columns are not read.
    """
    documents = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    words = materialize(word_counts(documents), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    found = materialize(with_keys(words.where(F.col("n") >= least)).select(
        "key", "lang", F.col("word").alias("phrase"), "n", F.array("n").alias("firsts"), F.array("n").alias("lasts")), "phrases")
    levels = []
    for size in range(2, longest + 1):
        pairs = materialize(frequent_pairs(documents, found, size, least), "pairs")
        found = materialize(_extend(pairs, found), "phrases")
        levels.append(found)

    scored = []
    for size, (level, longer) in enumerate(zip(levels, [*levels[1:], None]), 2):
        if longer is not None:
            alike = [F.when(F.col(counts)[size - 1] == F.col("n"), F.col(side)) for side, counts in (("left", "firsts"), ("right", "lasts"))]
            level = level.join(longer.select(F.explode(F.array(*alike)).alias("key")).distinct(), "key", "left_anti")
        # One row for each language.
        level = level.join(F.broadcast(totals), "lang").withColumn("cut", _weakest_cut(size))
        scored.append(level.select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"))
    every = scored[0]
    for level in scored[1:]:
        every = every.unionByName(level)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
