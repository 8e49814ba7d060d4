"""Words that may be misspellings of others, by an index of bitsets over the vocabulary.

Two words are near if they differ by one inserted, deleted or replaced letter. Near words share their first or their
last half, so the vocabulary is dealt into blocks by halves. The index of a block has, for each position and letter, a bitset of the
words with that letter there. A word is compared with all others at once: reading it letter by letter, bitsets keep which
words agree so far without an error and which with one, at the same position or one before or after it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bgmart.llm.tables import materialize

WORD = "[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST, LEAST_COUNT = 5, 3
#: A form has to occur so many times as often as its variant.
DOMINANCE = 2

#: Words of a block that are indexed together; larger blocks are compared part by part.
PART = 8192
#: Letters of all words of a part. Blocks of words of LONG letters and more have groups of their own.
PART_LETTERS, LONG = 16 * PART, 64
#: Words that are compared at once.
STEP = 256


def count_words(documents: DataFrame) -> DataFrame:
    """Words of SHORTEST letters in `documents` (text) that occur LEAST_COUNT times: word, n. A-Z are lower-cased."""
    runs = documents.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("run")).where(
        F.char_length("run") >= SHORTEST)
    return runs.groupBy(F.translate("run", CAPITALS, SMALL).alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _blocks(words: DataFrame) -> DataFrame:
    """The words of each block, in groups of a bounded size: side, m, bucket, i, j, half, word, n, asks, indexed.

    Blocks (side, m, half) hold the words of m and of m + 1 letters whose first or last m // 2 letters are `half`.
    """
    size = F.char_length("word")
    half = F.floor(F.col("m") / 2).cast("int")
    rows = words.withColumn("m", F.explode(F.when(size > SHORTEST, F.array(size - 1, size)).otherwise(F.array(size)))).select(
        "word", "n", "m", F.explode(F.array(
            F.struct(F.lit(0).alias("side"), F.left("word", half).alias("half")),
            F.struct(F.lit(1).alias("side"), F.right("word", half).alias("half")))).alias("block")).select("word", "n", "m", "block.*")
    rows = materialize(rows, "blocks")
    block = ["side", "m", "half"]
    most = F.greatest(F.lit(64), F.floor(F.lit(PART_LETTERS) / F.col("m")))
    # Few blocks are large. Written out, their size is known, so that they are sent to the rows while they are small enough for it.
    large = materialize(rows.groupBy(*block).count().withColumn("parts", F.ceil(F.col("count") / most).cast("int")).where("parts > 1").drop("count"), "large-blocks")
    buckets = rows.count() // (4 * PART) + 1  # each holds one group for each m
    rows = rows.join(large, block, "left")
    own = F.pmod(F.xxhash64("word"), F.coalesce("parts", F.lit(1))).cast("int")
    alone = F.col("parts").isNotNull() | (F.col("m") >= LONG)
    rows = rows.withColumn("own", own).withColumn(
        "bucket", F.when(alone, F.xxhash64("half")).otherwise(F.pmod(F.xxhash64("half"), F.lit(buckets))))
    # The words of part i ask for those near them in the index of part j.
    part = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    asking = rows.withColumn("j", part).select(
        "side", "m", "bucket", F.col("own").alias("i"), "j", "half", "word", "n", F.lit(True).alias("asks"), (F.col("own") == F.col("j")).alias("indexed"))
    indexed = rows.where("parts is not null").withColumn("i", part).where("i != own").select(
        "side", "m", "bucket", "i", F.col("own").alias("j"), "half", "word", "n", F.lit(False).alias("asks"), F.lit(True).alias("indexed"))
    return asking.unionByName(indexed)


def bitsets(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct code a bitset of its places in `codes`, after an empty one; the row of each code from 0 to the largest."""
    found = np.unique(codes)
    bits = np.zeros((len(found) + 1, -(-len(codes) // 64) * 64), dtype=bool)
    bits[1:, :len(codes)] = codes == found[:, None]
    rows = np.zeros(int(found.max(initial=0)) + 1, dtype=np.int64)
    rows[found] = np.arange(1, len(found) + 1)
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64), rows


class PositionIndex:
    """A bitset over words for each position and letter. Words are rows of letters; 0 follows their last letter."""

    def __init__(self, letters: np.ndarray):
        self.sets = []
        for codes in letters.T:
            bits, rows = bitsets(codes)
            self.sets.append((bits, np.append(rows, np.zeros(256 - len(rows), dtype=np.int64))))

    def having(self, position: int, letters: np.ndarray) -> np.ndarray:
        bits, rows = self.sets[position]
        return bits[rows[letters]]

    def near(self, asked: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
        """For each asked word, the indexed words one error away from it, and those that begin with the same `half` letters."""
        shape = (len(asked), self.sets[0][0].shape[1])
        equal = np.full(shape, ~np.uint64(0))
        replaced, longer, shorter = (np.zeros(shape, dtype=np.uint64) for _ in range(3))
        begins = equal
        for k in range(asked.shape[1] - 1):
            here = self.having(k, asked[:, k])
            longer = (longer | equal) & self.having(k + 1, asked[:, k])
            shorter = (shorter & self.having(k - 1, asked[:, k]) if k else shorter) | equal
            replaced = (replaced & here) | (equal & ~here)
            equal = equal & here
            if k == half - 1:
                begins = equal
        return (replaced | longer | shorter) & ~equal, begins


def near_words(group: pa.Table) -> pa.Table:
    """How many words of the group's index are near each asking word, and the first of them by count and then by letters."""
    side, m = group["side"][0].as_py(), group["m"][0].as_py()
    group = group.sort_by([("n", "descending"), ("word", "ascending")])
    letters = np.array([x.encode("latin-1") for x in group["word"].to_pylist()], dtype=f"S{m + 3}").view(np.uint8).reshape(-1, m + 3)
    asks, indexed = (np.asarray(group[c].combine_chunks()) for c in ("asks", "indexed"))
    _, block = np.unique(np.asarray(group["half"].to_pandas(), dtype=object).astype(str), return_inverse=True)
    asking, held = np.flatnonzero(asks), np.flatnonzero(indexed)
    index = PositionIndex(letters[held])
    blocks, block_row = bitsets(block[held])
    block_row = np.append(block_row, np.zeros(block.max() + 1 - len(block_row), dtype=np.int64))
    lengths, length_row = bitsets((letters[held, m] > 0).astype(np.int64))
    short = lengths[length_row[0]]

    rows, counts, first = [], [], []
    for start in range(0, len(asking), STEP):
        here = asking[start:start + STEP]
        near, begins = index.near(letters[here], m // 2)
        near &= blocks[block_row[block[here]]]
        near[letters[here, m] > 0] &= short  # two words of m + 1 letters meet in the block of that length
        if side == 1:
            near &= ~begins  # met in a block of first halves
        n = np.bitwise_count(near).sum(axis=1, dtype=np.int64)
        some = np.flatnonzero(n)
        word = (near[some] != 0).argmax(axis=1)
        bits = near[some, word]
        rows.append(here[some])
        counts.append(n[some])
        first.append(held[word * 64 + np.bitwise_count((bits & -bits) - np.uint64(1))])
    rows, counts, first = map(np.concatenate, (rows, counts, first)) if rows else (np.empty(0, np.int64),) * 3
    return pa.table({"word": group["word"].take(pa.array(rows)), "n_near": pa.array(counts),
                     "form": group["word"].take(pa.array(first)), "form_n": group["n"].take(pa.array(first))})


def follow(links: DataFrame) -> DataFrame:
    """The end of the chain that starts at every word of `links` (word, form): word, root. Each pass halves what is left."""
    roots = materialize(links.select("word", F.col("form").alias("root")), "roots")
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = materialize(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return roots


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Every word of `documents` (text) with the more frequent word that it may be a misspelling of.

    Words are runs of letters up to U+00FF, with A-Z lower-cased, of five letters that occur three times. Returns word, form (of the
    near words the most frequent, ties to the first by code points, if it occurs twice as often; else null), root (the last
    word reached from form to form, the word itself without a form), n, n_near (near words) and form_n. Null texts have no words;
    rows that repeat count each time. Other columns are not read.
    """
    words = materialize(count_words(documents), "vocabulary")
    near = _blocks(words).groupBy("side", "m", "bucket", "i", "j").applyInArrow(
        near_words, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("form")))
    near = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    dominant = -F.col("best.n") >= DOMINANCE * F.col("n")
    found = materialize(words.join(near, "word", "left").select(
        "word", F.when(dominant, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(dominant, -F.col("best.n")).alias("form_n")), "near-words")
    roots = follow(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
