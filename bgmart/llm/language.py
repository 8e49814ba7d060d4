"""Language identification by cross-parsing.

Each language is a suffix automaton of text labelled with it. A text is parsed
greedily into the longest phrases that occur in that text; the fewer phrases it
takes, the closer the language. Phrase counts are normalised to bits per character: a phrase costs its place in the
learned text, its length and the symbol after it. All languages' automata are arrays, which many pieces of text walk in step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bgmart.llm.held import held
from bgmart.llm.symbols import LETTERS, SPACE, SYMBOLS, to_symbols
from bgmart.llm.words import slices

#: Bounds of what is learned: symbols for each language, and of any one document.
LEARNED_SYMBOLS = 40_000
LEARNED_EXCERPT = 4_000
#: Texts are parsed in pieces of this many characters; a phrase ends with its piece.
PIECE = 1024
UNKNOWN = "und"
#: Bits for a phrase's length and the symbol after it. Without them, a language known by a few letters would need the fewest bits.
LENGTH_AND_SYMBOL = 2 + np.log2(SYMBOLS)
#: A text is in a language if it needs at most TOLERANCE times the bits per character at this quantile of labelled text.
QUANTILE, TOLERANCE = 0.99, 1.1


def suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """The transitions of every state of the automaton that accepts the substrings of `text`; state 0 is the start."""
    moves, link, depth, last = [{}], [-1], [0], 0
    for symbol in text.tolist():
        new = len(moves)
        moves.append({})
        depth.append(depth[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if depth[target] != depth[at] + 1:  # split off the part of the target that ends here too
                copy = len(moves)
                moves.append(dict(moves[target]))
                depth.append(depth[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
    return moves


def parser_table(text: np.ndarray) -> np.ndarray:
    """What follows a state (times SYMBOLS) plus a symbol: twice the next such state, plus 1 if a phrase ended before."""
    moves = suffix_automaton(text)
    alone = len(moves)  # the state after a symbol that was never learned: a phrase of its own
    start = np.full(SYMBOLS, alone * 2 * SYMBOLS, dtype=np.int32)
    table = np.tile(start, (len(moves) + 1, 1))
    for state, found in enumerate(moves):
        table[state, list(found)] = np.fromiter(found.values(), np.int32, len(found)) * (2 * SYMBOLS)
    start = table[0] + 1
    for state, found in enumerate([*moves[1:], {}], 1):
        unknown = np.ones(SYMBOLS, dtype=bool)
        unknown[list(found)] = False
        table[state, unknown] = start[unknown]
    return table.ravel()


def count_phrases(table: np.ndarray, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The phrases of each piece. Pieces come longest first, and none is empty."""
    state = np.zeros(len(starts), dtype=np.int32)
    phrases = np.ones(len(starts), dtype=np.int32)
    left = np.searchsorted(-lengths, -np.arange(int(lengths[0]) if len(lengths) else 0), side="left")
    for step, n in enumerate(left):
        found = table[state[:n] + symbols[starts[:n] + step]]
        phrases[:n] += found & 1
        np.right_shift(found, 1, out=state[:n])
    return phrases


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' letters as symbols, with one SPACE for whatever stands between; each text's start and length."""
    symbols, starts, lengths = to_symbols(texts, 1)
    letter = (symbols >= LETTERS.start) & (symbols < LETTERS.stop)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    place = np.concatenate([[0], np.cumsum(keep)])
    return np.where(letter, symbols, SPACE)[keep], place[starts], place[starts + lengths] - place[starts]


def learn(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Learned text of every lang of `labelled` (text, lang), as symbols; rows without either are left out.

    So are languages whose text has no letter. It is a sample, chosen by a hash of the texts and bounded by LEARNED_SYMBOLS and LEARNED_EXCERPT.
    """
    labelled = labelled.where("lang is not null and text is not null").select(
        "lang", F.left("text", F.lit(LEARNED_EXCERPT)).alias("text"), F.xxhash64("text").alias("hash"))
    # Copies are learned once, so they count once here too; else a language of many copies would have no text drawn.
    sizes = labelled.select("lang", "hash", F.length("text").alias("n")).distinct()
    share = {r["lang"]: 4 * LEARNED_SYMBOLS / max(r["n"], 1) for r in sizes.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    if not share:
        return {}
    share = F.create_map(*[F.lit(x) for k, v in share.items() for x in (k, min(1.0, v))])[F.col("lang")]
    rows = labelled.where(F.pmod("hash", F.lit(1_000_000)) < share * 1_000_000).distinct().toArrow().sort_by("hash")
    found = {}
    for lang in sorted(set(rows["lang"].to_pylist())):
        texts = rows.filter(pa.compute.equal(rows["lang"], lang))["text"].combine_chunks()
        found[lang] = letters(texts)[0][:LEARNED_SYMBOLS]
    return {lang: text for lang, text in found.items() if len(text)}


def parser_tables(learned: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {lang: parser_table(text) for lang, text in learned.items()}


def phrase_bits(learned: np.ndarray) -> float:
    """What each phrase of a text costs in a language."""
    return np.log2(len(learned)) + LENGTH_AND_SYMBOL


def predict(shared, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The language of each text, its score and its bits per character, by the learned texts in a broadcast.

    The bits leave out the last phrase of each piece, which the piece's end cuts off.
    """
    tables = held(shared.value, parser_tables)
    symbols, starts, lengths = letters(texts)
    known = lengths > 0
    for k in np.flatnonzero(~known):  # letters beyond the first plane
        known[k] = any(map(str.isalpha, texts[int(k)].as_py() or ""))

    pieces = -(-lengths // PIECE)
    row = np.repeat(np.arange(len(texts)), pieces)
    offset = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * PIECE
    size = np.minimum(lengths[row] - offset, PIECE)
    order = np.argsort(-size, kind="stable")
    row, offset, size = row[order], offset[order], size[order]
    bits = np.array([np.bincount(row, count_phrases(table, symbols, starts[row] + offset, size), len(texts))
                     * phrase_bits(shared.value[lang]) for lang, table in tables.items()]).reshape(-1, len(texts))
    if not len(bits):
        return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
    names, best = list(tables), bits.argmin(axis=0)
    second = np.partition(bits, 1, axis=0)[1] if len(bits) > 1 else np.full(len(texts), np.inf)
    score = np.where(known, 1 - bits.min(axis=0) / np.maximum(second, 1e-9), 0.0)
    phrase = np.array([phrase_bits(shared.value[lang]) for lang in names])[best]
    needed = (bits.min(axis=0) - phrase * -(-lengths // PIECE)) / np.maximum(lengths, 1)
    return [names[k] if ok else UNKNOWN for k, ok in zip(best, known)], np.clip(score, 0, 1), needed


def identify_language(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """The language of every row of `documents` (doc_id, text), learned from `labelled` (text, lang).

    Returns doc_id, lang_pred (a learned lang, or "und" for texts that are null or have no letter) and score:
    the share of bits that the best language saves against the second, from 0 for a tie (the first in
    alphabetical order wins) to 1 if there is no second. If nothing can be learned, every row is "und". Rows
    that repeat are judged one by one; other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(learn(labelled))

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            names, scores, _ = predict(shared, batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(identified, "doc_id long, lang_pred string, score double")


def _halves(labelled: DataFrame) -> tuple[dict[str, np.ndarray], DataFrame]:
    """Learned text of every language, and the labelled rows that nothing was learned from.

    Copies of a text are in the same half. A language whose texts are all in the second half is learned from them.
    """
    labelled = labelled.select("text", "lang").where("lang is not null and text is not null")
    second = F.pmod(F.xxhash64("text"), F.lit(2)) == 1
    learned = learn(labelled.where(~second))
    rest = labelled.where(second)
    return learn(rest) | learned, rest.where(F.col("lang").isin(list(learned)))


def bit_limits(shared, labelled: DataFrame) -> dict[str, float]:
    """The most bits per character that a text may need in each language, by what `labelled` text of it needs."""
    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            names, _, bits = predict(shared, batch["text"])
            right = pa.array([a == b for a, b in zip(names, batch["lang"].to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(bits)], ["lang", "bits"]).filter(right)

    limit = F.percentile_approx("bits", QUANTILE, 10_000) * TOLERANCE
    return {r["lang"]: r["most"] for r in labelled.select("text", "lang").mapInArrow(needed, "lang string, bits double")
            .groupBy("lang").agg(limit.alias("most")).collect()}


def keep_identified_documents(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """The rows of `documents` whose text is in a language of `labelled` (text, lang), with all their columns.

    A text is in its best language if it needs no more bits per character there than nearly all labelled text that nothing was
    learned from. Languages without such text have the highest limit of the others. If no language can be learned, all rows are kept.
    """
    learned, unseen = _halves(labelled)
    if not learned:
        return documents
    shared = documents.sparkSession.sparkContext.broadcast(learned)
    limits = bit_limits(shared, unseen)
    highest = max(limits.values(), default=np.inf)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            names, _, bits = predict(shared, batch["text"])
            yield batch.filter(pa.array([x != UNKNOWN and n <= limits.get(x, highest) for x, n in zip(names, bits)], pa.bool_()))

    return documents.mapInArrow(identified, documents.schema)
