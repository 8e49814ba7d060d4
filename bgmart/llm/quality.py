"""Quality filter: perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model predicts each character's symbol from the three before it. Its n-grams are counted
over all trusted documents; discounted probabilities and back-off weights come from joins
of the count tables with their contexts' totals. There are 64**4 n-grams at most,
so the finished tables have a fixed bound and travel to every task. A document is rejected if its
perplexity, its worst stretch or its longest run of one word lies above its language's limit: a quantile of what
trusted text in that language shows, times a tolerance. A few insults hardly change the perplexity of a long text,
but they stand out in their stretch; a common word over and over is likely everywhere, but makes a long run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bgmart.llm.held import held
from bgmart.llm.symbols import BITS, SYMBOLS, to_symbols
from bgmart.llm.words import hash_words, slices
from bgmart.session import materialize

ORDER = 4
QUANTILE = 0.99
#: Characters of a stretch. Every stretch of a text is looked at.
STRETCH = 16
#: What a document is judged by, and how many times its language's quantile each may be.
TOLERANCES = {"perplexity": 1.5, "worst_stretch": 1.15, "longest_run": 1.5}


def _codes(symbols: np.ndarray) -> np.ndarray:
    """The code of the n-gram that ends at each symbol, its oldest symbol in the highest bits."""
    codes = np.zeros(len(symbols), dtype=np.int32)
    for back in range(min(ORDER, len(symbols))):
        codes[back:] |= symbols[:len(symbols) - back].astype(np.int32) << (BITS * back)
    return codes


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        symbols, starts, lengths = to_symbols(batch["text"], ORDER - 1)
        inside = np.ones(len(symbols), dtype=bool)
        inside[(starts[:, None] - np.arange(1, ORDER)).ravel()] = False
        codes, counts = np.unique(_codes(symbols)[inside], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(codes, pa.int32()), pa.array(counts, pa.int64())], ["code", "count"])


@dataclass
class Model:
    """For each order from 1: n-gram codes with discounted probabilities, contexts with back-off weights."""

    codes: list[np.ndarray]
    shares: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]

    def log_probabilities(self) -> np.ndarray:
        """The natural logarithm of the interpolated probability of every possible n-gram's last symbol."""
        table = np.full(SYMBOLS, 1 / SYMBOLS, dtype=np.float32)
        for order, (codes, shares, contexts, weights) in enumerate(
                zip(self.codes, self.shares, self.contexts, self.weights), 1):
            back_off = np.ones(SYMBOLS ** (order - 1), dtype=np.float32)
            back_off[contexts] = weights
            lower = table.reshape(-1, SYMBOLS)
            table = (back_off.reshape(-1, len(lower))[:, :, None] * lower).ravel() if order > 1 else back_off * table
            table[codes] += shares
        return np.log(table, out=table)


def train(trusted: DataFrame) -> Model:
    """Fits the model on all rows of `trusted` (text string). Without any text, every symbol is equally likely."""
    counts = materialize(trusted.select("text").mapInArrow(_count, "code int, count long")
                         .groupBy("code").agg(F.sum("count").alias("count")), "ngram-counts")
    found = []
    for order in range(ORDER, 0, -1):
        sizes = {r["count"]: r["n"] for r in counts.where("count <= 4").groupBy("count").agg(F.count("*").alias("n"))
                 .collect()}
        once, twice, thrice, four = (sizes.get(k, 0) + 1e-9 for k in (1, 2, 3, 4))
        y = once / (once + 2 * twice)
        discounts = [min(max(k - (k + 1) * y * b / a, 0.1), k - 0.05) for k, a, b in
                     ((1, once, twice), (2, twice, thrice), (3, thrice, four))]
        discount = F.when(F.col("count") == 1, discounts[0]).when(F.col("count") == 2, discounts[1]).otherwise(discounts[2])
        context = F.shiftright("code", BITS)
        totals = counts.groupBy(context.alias("context")).agg(
            F.sum("count").alias("total"), (F.sum(discount) / F.sum("count")).alias("weight"))
        shares = counts.withColumn("context", context).join(totals, "context").select(
            "code", ((F.col("count") - discount) / F.col("total")).cast("float").alias("share"))
        rows, weights = shares.toArrow(), totals.select("context", F.col("weight").cast("float")).toArrow()
        found.append((rows["code"].to_numpy(), rows["share"].to_numpy(), weights["context"].to_numpy(),
                      weights["weight"].to_numpy()))
        # A shorter n-gram counts once for each symbol seen before it.
        counts = materialize(counts.groupBy(F.col("code").bitwiseAND(SYMBOLS ** (order - 1) - 1).alias("code"))
                             .agg(F.count("*").alias("count")), "ngram-counts") if order > 1 else counts
    return Model(*map(list, zip(*reversed(found))))


def longest_runs(texts: pa.Array) -> np.ndarray:
    """How often each text has one word in a row at most; 0 for texts without words."""
    words, first = hash_words(texts)
    new = np.ones(len(words) + 1, dtype=bool)
    new[1:-1] = words[1:] != words[:-1]
    new[first] = True
    runs, found, some = np.flatnonzero(new), np.zeros(len(texts), dtype=np.int64), np.diff(first) > 0
    if some.any():
        found[some] = np.maximum.reduceat(np.diff(runs), np.searchsorted(runs, first[:-1][some]))
    return found


def measure(shared, texts: pa.Array) -> np.ndarray:
    """A row for each of TOLERANCES with its value for each text; not a number for texts without characters.

    The worst stretch is the least likely one under the broadcast model, as the negative logarithm of its probability.
    A text shorter than STRETCH is one stretch.
    """
    table = held(shared.value, Model.log_probabilities)
    symbols, starts, lengths = to_symbols(texts, ORDER - 1)
    total = np.concatenate([[0.0], np.cumsum(-table[_codes(symbols)], dtype=np.float64)])
    whole = total[starts + lengths] - total[starts]
    worst, long = whole.copy(), lengths >= STRETCH
    if long.any():
        stretches = np.append(total[STRETCH:] - total[:-STRETCH], 0)
        ranges = np.stack([starts[long], (starts + lengths)[long] - STRETCH + 1], axis=1)
        worst[long] = np.maximum.reduceat(stretches, ranges.ravel())[::2]
    with np.errstate(invalid="ignore", divide="ignore"):
        found = np.stack([np.exp(whole / lengths), worst, longest_runs(texts)])
    found[:, lengths == 0] = np.nan
    return found


def score(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang and the measures in TOLERANCES of every row of `documents` (doc_id, text, lang)."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["lang"], *(pa.array(x, pa.float64(), mask=np.isnan(x))
                                                   for x in measure(shared, batch["text"]))],
                ["doc_id", "lang", *TOLERANCES])

    return documents.select("doc_id", "text", "lang").mapInArrow(
        scored, "doc_id long, lang string, " + ", ".join(f"{x} double" for x in TOLERANCES))


def thresholds(scores: DataFrame, trusted: DataFrame) -> DataFrame:
    """The highest measures kept in each language: one row for each lang, and one for no language.

    Languages without trusted documents, and rows without a language, get the limits over all trusted documents.
    """
    limits = [(F.percentile_approx(x, QUANTILE, 10_000) * tolerance).alias(x) for x, tolerance in TOLERANCES.items()]
    known = materialize(scores.join(trusted.select("doc_id").distinct(), "doc_id", "left_semi"), "trusted-scores")
    return known.where("lang is not null").groupBy("lang").agg(*limits).unionByName(
        known.agg(F.lit(None).cast("string").alias("lang"), *limits))


def trusted_ids(labels: DataFrame) -> DataFrame:
    """The doc_id of documents whose labels all say good quality and not toxic."""
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return good.where("quality = 1 and toxic = 0").select("doc_id")


def _fit(documents: DataFrame, labels: DataFrame) -> tuple[Model, DataFrame, dict[str, dict]]:
    """The model, every document's measures under it, and for each measure the limit of each language code."""
    trusted = materialize(trusted_ids(labels).join(documents.select("doc_id"), "doc_id", "left_semi"), "trusted")
    # Ids are hashed within each task, so that texts need no sorting.
    model = train(documents.select("doc_id", "text").join(trusted.hint("shuffle_hash"), "doc_id", "left_semi"))
    scores = materialize(score(documents, model), "perplexities")
    rows = thresholds(scores, trusted).collect()
    return model, scores, {x: {r["lang"]: r[x] for r in rows} for x in TOLERANCES}


def classify_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores every row of `documents` (doc_id, text, lang) and says whether it is kept.

    `labels` (doc_id, quality 0/1, toxic 0/1) names the trusted text. Returns doc_id, lang,
    perplexity, worst_stretch, longest_run, threshold (of the perplexity) and kept. Null and empty texts have no perplexity and are rejected. Repeated rows are
    scored one by one. Without trusted text nothing can be judged, and every other document is kept.
    """
    _, scores, limits = _fit(documents, labels)
    kept = F.col("perplexity").isNotNull()
    for x in TOLERANCES:
        kept &= F.coalesce(F.col(x) <= _limit(limits[x]), F.lit(True))
    return scores.withColumn("threshold", _limit(limits["perplexity"])).withColumn("kept", kept)


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `documents` that `classify_quality` keeps, with all their columns."""
    model, _, limits = _fit(documents, labels)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            langs = batch["lang"].to_pylist()
            most = [[limits[x].get(lang) or limits[x].get(None) or np.inf for lang in langs] for x in TOLERANCES]
            yield batch.filter(pa.array((measure(shared, batch["text"]) <= np.array(most)).all(axis=0)))

    return documents.mapInArrow(good, documents.schema)


def _limit(limits: dict) -> F.Column:
    known = [x for k, v in limits.items() if k is not None and v is not None for x in (F.lit(k), F.lit(v))]
    rest = F.lit(limits.get(None)).cast("double")
    return F.coalesce(F.create_map(*known)[F.col("lang")], rest) if known else rest
