"""Toxicity by learning from confirmed toxic examples and unlabelled text only.

A text is judged by its words and their beginnings, so that inflected words count too. The risk of calling text
toxic that is not is estimated from unlabelled text, less the share of it that is toxic (the class prior). What
is left can't be negative: where it would be, the model has begun to learn its examples by heart, and steps back.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bgmart.llm.held import held
from bgmart.llm.words import hash_spans, slices, utf8_bytes, word_spans

#: Texts that are learned from, of confirmed ones and of unlabelled ones, and the most features that get a weight.
EXAMPLES, FEATURES = 10_000, 50_000
#: A feature needs so many confirmed texts, so many standard deviations above what unlabelled text makes expect.
LEAST_EXAMPLES, SURPRISE = 5, 4.0
#: Bytes of the beginnings of words that count as features.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Texts with this score or more are called toxic.
TOXIC = 0.7

STEPS, RATE, DECAY = 300, 0.05, 1e-4
FILTER_BITS = 1 << 24

LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all words and beginnings of words, and the text that each is in. A-Z count as a-z."""
    data, offsets = utf8_bytes(texts)
    starts, ends, first = word_spans(data, offsets, LETTER)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    longer = [np.flatnonzero(ends - starts > n) for n in BEGINNINGS]
    salts = np.repeat(np.array([0, *BEGINNINGS], dtype=np.uint64), [len(starts), *map(len, longer)])
    word = np.concatenate([np.arange(len(starts)), *longer])
    cut = np.concatenate([ends, *[starts[k] + n for k, n in zip(longer, BEGINNINGS)]])
    return hash_spans(data, starts[word], cut) + salts, row[word]


def distinct(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once for each row."""
    order = np.lexsort((keys, rows))
    keys, rows = keys[order], rows[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    return keys[new], rows[new]


class Model(NamedTuple):
    """Weights of features by sorted key, and what is added to their sum. Without features, nothing is toxic."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float


class Lookup:
    """Finds the places of keys among sorted ones; a filter spares the search for most others."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.filter = np.zeros(FILTER_BITS, dtype=bool)
        self.filter[self._slots(keys)] = True

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys & np.uint64(FILTER_BITS - 1)).astype(np.int64)

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The places of all features of the texts that are among the keys, once for each text, and their texts."""
        keys, rows = features(texts)
        likely = self.filter[self._slots(keys)]
        keys, rows = distinct(keys[likely], rows[likely])
        place = np.searchsorted(self.keys, keys)
        found = np.append(self.keys, np.uint64(0))[place] == keys
        found &= place < len(self.keys)
        return place[found], rows[found]


def _examples(known: DataFrame, labels: DataFrame) -> DataFrame:
    """A bounded sample of the ids to learn from: doc_id, toxic. Texts that repeat are drawn once."""
    confirmed = labels.where("toxic = 1").select("doc_id", F.lit(True).alias("toxic")).distinct()
    texts = known.where("text is not null").select("doc_id", F.xxhash64("text").alias("hash")).join(confirmed, "doc_id", "left").groupBy(
        "hash").agg(F.max_by("doc_id", F.coalesce("toxic", F.lit(False))).alias("doc_id"), F.max("toxic").alias("toxic"))
    drawn = texts.orderBy("hash").limit(EXAMPLES).select("doc_id", F.lit(False).alias("toxic"))
    return texts.where("toxic").orderBy("hash").limit(EXAMPLES).select("doc_id", "toxic").unionByName(drawn)


def telling_features(texts: DataFrame, confirmed: int, unlabelled: int) -> np.ndarray:
    """The keys of features that are more frequent in confirmed texts than in unlabelled ones, of `texts` (text, toxic)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, rows = distinct(*features(batch["text"]))
            toxic = np.asarray(batch["toxic"].to_numpy(zero_copy_only=False), dtype=bool)[rows]
            keys, place = np.unique(keys, return_inverse=True)
            n = [np.bincount(place[x], minlength=len(keys)).astype(np.int64) for x in (toxic, ~toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *map(pa.array, n)], ["key", "toxic", "other"])

    expected = (F.col("other") + 1) * (confirmed / unlabelled)
    surprise = (F.col("toxic") - expected) / F.sqrt(expected)
    found = texts.mapInArrow(counted, "key long, toxic long, other long").groupBy("key").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where(
        (F.col("toxic") >= LEAST_EXAMPLES) & (surprise >= SURPRISE)).orderBy(F.desc(surprise), "key").limit(FEATURES).select("key").toArrow()
    return np.sort(np.asarray(found["key"].combine_chunks()).view(np.uint64))


def fit(places: np.ndarray, rows: np.ndarray, toxic: np.ndarray, size: int, prior: float) -> tuple[np.ndarray, float]:
    """Weights of `size` features and a bias that minimise the non-negative risk over texts that are confirmed or unlabelled."""
    weights, moments = np.append(np.zeros(size), -2.0), np.zeros((2, size + 1))
    share = np.where(toxic, 1 / max(toxic.sum(), 1), 1 / max((~toxic).sum(), 1))
    for step in range(1, STEPS + 1):
        g = weights[-1] + np.bincount(rows, weights[places], minlength=len(toxic))
        p = 1 / (1 + np.exp(-np.clip(g, -40, 40)))
        called_clean = np.where(toxic, -prior, 1.0) * share  # weighs the loss of each text as a negative one
        if called_clean @ np.logaddexp(0, g) >= 0:
            slope = called_clean * p - np.where(toxic, prior * share * (1 - p), 0)
        else:
            slope = -called_clean * p
        slope = np.append(np.bincount(places, slope[rows], minlength=size) + DECAY * prior * weights[:-1], slope.sum())
        moments += np.array([[0.1], [0.001]]) * (np.array([slope, slope**2]) - moments)
        mean, square = moments[0] / (1 - 0.9**step), moments[1] / (1 - 0.999**step)
        weights -= RATE * mean / (np.sqrt(square) + 1e-8)
    return weights[:-1], weights[-1]


def threshold(g: np.ndarray, toxic: np.ndarray) -> float:
    """The limit with the greatest recall**2 / share called toxic, which needs no negative examples; midway to the next lower sum."""
    limits = np.unique(g)[::-1]
    above = [len(x) - np.searchsorted(np.sort(x), limits) for x in (g[toxic], g[~toxic])]
    best = int(np.argmax(above[0]**2 / np.maximum(above[1], 1)))
    return float(limits[best] + limits[min(best + 1, len(limits) - 1)]) / 2


def learn(known: DataFrame, labels: DataFrame) -> Model:
    """A model from `known` (doc_id, text), of which `labels` (doc_id, toxic) confirms some as toxic."""
    nothing = Model(np.empty(0, np.uint64), np.empty(0), 0.0)
    prior = labels.where("toxic is not null").agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0]
    ids = _examples(known, labels).toArrow()
    confirmed = int(np.sum(ids["toxic"].to_numpy()))
    if not prior or not confirmed:
        return nothing
    # A bounded number of ids goes to the documents, so that no text moves.
    sample = known.select("doc_id", "text").join(F.broadcast(known.sparkSession.createDataFrame(ids)), "doc_id")
    keys = telling_features(sample.select("text", "toxic"), confirmed, len(ids) - confirmed)
    if not len(keys):
        return nothing
    shared = known.sparkSession.sparkContext.broadcast(keys)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = held(shared.value, Lookup)
        for batch in slices(batches, "text"):
            places, rows = lookup.find(batch["text"])
            ends = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, places), batch["toxic"]], ["places", "toxic"])

    texts = sample.select("text", "toxic").mapInArrow(found, "places array<long>, toxic boolean").toArrow()
    toxic = np.asarray(texts["toxic"].to_numpy(), dtype=bool)
    places = texts["places"].combine_chunks()
    rows = np.repeat(np.arange(len(toxic)), np.asarray(pa.compute.list_value_length(places)))
    places = np.asarray(places.flatten())
    weights, bias = fit(places, rows, toxic, len(keys), prior)
    g = np.bincount(rows, weights[places], minlength=len(toxic)) + bias
    return Model(keys, weights, bias - threshold(g, toxic) + np.log(TOXIC / (1 - TOXIC)))


def score_toxicity(documents: DataFrame, known: DataFrame, labels: DataFrame) -> DataFrame:
    """How likely each row of `documents` (doc_id, text) is toxic, learned from `known` (doc_id, text) and `labels` (doc_id, toxic).

    Only labels of 1 serve as examples; of the others, only their number is used, for the share of toxic text. At most EXAMPLES confirmed and
    as many other texts are learned from. Returns doc_id, score (0 to 1) and predicted (1 from TOXIC on). Null and
    empty texts have the score of a text without toxic words; if nothing toxic is known, every score is 0. Rows that repeat are
    judged one by one; other columns are not read.
    """
    model = learn(known, labels)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, weights, bias = shared.value
        lookup = held(keys, Lookup)
        for batch in slices(batches, "text"):
            places, rows = lookup.find(batch["text"])
            g = np.bincount(rows, weights[places], minlength=len(batch)) + bias
            score = 1 / (1 + np.exp(-np.clip(g, -40, 40))) if len(keys) else np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score), pa.array((score >= TOXIC).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return documents.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double, predicted int")
