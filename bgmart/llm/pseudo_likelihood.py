"""Masked pseudo-likelihood: how well a small network predicts each character of a text from both sides.

The tokens are characters, as 64 symbols. A window is a token with SIDE neighbours on either side; the windows of the whole corpus are counted,
and a network with one hidden layer learns to tell the middle token from the others. Learning is spread
out: in each round every shard trains a copy on all its windows, and the copies are averaged by the tokens that they saw. A
document's score is the sum of its tokens' conditional log-probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bgmart.llm.symbols import BITS, SYMBOLS, sums, to_symbols
from bgmart.llm.words import slices
from bgmart.session import materialize

SIDE = 2
HIDDEN = 48
#: There are SHARDS at least, and more of them once they would hold over STEPS times BATCH / 2 distinct windows.
SHARDS, ROUNDS = 12, 5
#: In a round each shard goes through all its windows in steps of BATCH, and again until it made STEPS steps.
STEPS, BATCH, RATE = 150, 2048, 0.01
_SHAPES = ((2 * SIDE, SYMBOLS, HIDDEN), (HIDDEN,), (HIDDEN, SYMBOLS), (SYMBOLS,))
_NEIGHBOURS = [k for k in range(2 * SIDE + 1) if k != SIDE]


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The window code around each symbol, and each text's start and length."""
    symbols, starts, lengths = to_symbols(texts, SIDE)
    padded = np.concatenate([np.zeros(SIDE, np.int32), symbols.astype(np.int32), np.zeros(SIDE, np.int32)])
    codes = np.zeros(len(symbols), np.int32)
    for k in range(2 * SIDE + 1):
        codes |= padded[k:k + len(symbols)] << (BITS * k)
    return codes, starts, lengths


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        codes, starts, lengths = _windows(batch["text"])
        inside = np.ones(len(codes), bool)
        inside[(starts[:, None] - np.arange(1, SIDE + 1)).ravel()] = False
        codes, counts = np.unique(codes[inside], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["window", "count"])


def _split(flat: np.ndarray) -> list[np.ndarray]:
    ends = np.cumsum([int(np.prod(s)) for s in _SHAPES])
    return [flat[e - int(np.prod(s)):e].reshape(s) for s, e in zip(_SHAPES, ends)]


def _forward(parameters: list[np.ndarray], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The neighbours, the hidden layer and the log-probability of every symbol in the middle."""
    inward, bias, outward, prior = parameters
    around = np.stack([(codes >> (BITS * k)) & (SYMBOLS - 1) for k in _NEIGHBOURS])
    hidden = np.tanh(sum(inward[k][around[k]] for k in range(2 * SIDE)) + bias)
    out = hidden @ outward + prior
    out -= out.max(axis=1, keepdims=True)
    out -= np.log(np.exp(out).sum(axis=1, keepdims=True))
    return around, hidden, out


def log_probabilities(flat: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The log-probability of each window's middle symbol, given the others."""
    parameters, found = _split(flat), np.empty(len(codes), np.float32)
    for start in range(0, len(codes), 16_384):
        part = codes[start:start + 16_384]
        found[start:start + len(part)] = _forward(parameters, part)[2][
            np.arange(len(part)), (part >> (BITS * SIDE)) & (SYMBOLS - 1)]
    return found


def _steps(codes: np.ndarray, counts: np.ndarray, draw: np.random.Generator) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The windows of each step with their weights. Each pass has every window, in proportion to its count.

    The most frequent windows are half of every step; the others are dealt out in the order of their counts, so
    that steps differ little from each other.
    """
    order = np.argsort(-counts, kind="stable")
    frequent, rest = order[:BATCH // 2], order[BATCH // 2:]
    steps = max(1, -(-len(rest) // (BATCH // 2)))
    shares = counts / counts.sum()
    for _ in range(-(-STEPS // steps)):
        rest = draw.permutation(rest)
        rest = rest[np.argsort(counts[rest], kind="stable")]
        for step in draw.permutation(steps):
            part = rest[step::steps]
            yield (codes[np.concatenate([frequent, part])],
                   np.concatenate([shares[frequent], shares[part] * steps]).astype(np.float32))


def train_shard(flat: np.ndarray, codes: np.ndarray, counts: np.ndarray, rate: float, seed: int) -> np.ndarray:
    """Adam over all windows of a shard, weighted by their counts."""
    flat, first, second = flat.copy(), np.zeros_like(flat), np.zeros_like(flat)
    one_hot = np.eye(SYMBOLS, dtype=np.float32)
    for step, (part, weights) in enumerate(_steps(codes, counts, np.random.default_rng(seed)), 1):
        parameters, gradient = _split(flat), np.zeros_like(flat)
        to_inward, to_bias, to_outward, to_prior = _split(gradient)
        around, hidden, out = _forward(parameters, part)
        error = (np.exp(out) - one_hot[(part >> (BITS * SIDE)) & (SYMBOLS - 1)]) * weights[:, None]
        to_outward += hidden.T @ error
        to_prior += error.sum(axis=0)
        back = (error @ parameters[2].T) * (1 - hidden ** 2)
        to_bias += back.sum(axis=0)
        for k in range(2 * SIDE):
            to_inward[k] += one_hot[around[k]].T @ back
        first += 0.1 * (gradient - first)
        second += 0.01 * (gradient ** 2 - second)
        flat -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return flat


def _learner(sent: Broadcast, turn: int) -> Callable:
    """What each shard does in one round."""
    def learned(table: pa.Table) -> pa.Table:
        counts = table["count"].to_numpy()
        found = train_shard(sent.value, table["window"].to_numpy(), counts, RATE / (1 + turn), turn)
        return pa.table({"tokens": [int(counts.sum())], "parameters": pa.array([found.tobytes()], pa.binary())})

    return learned


def train(documents: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Fits the network on the windows of all rows of `documents` (text); its parameters on end."""
    windows = materialize(documents.select("text").mapInArrow(_count, "window int, count long").groupBy("window").agg(
        F.sum("count").alias("count")), "windows")
    shards = max(SHARDS, -(-windows.count() // (STEPS * BATCH // 2)))
    windows = windows.withColumn("shard", F.pmod(F.xxhash64("window"), F.lit(shards)))
    flat = np.random.default_rng(6).normal(0, 0.1, sum(int(np.prod(s)) for s in _SHAPES)).astype(np.float32)
    for turn in range(rounds):
        sent = documents.sparkSession.sparkContext.broadcast(flat)
        rows = windows.groupBy("shard").applyInArrow(
            _learner(sent, turn), "tokens long, parameters binary").collect()  # one row of 62 kB for each shard
        if rows:
            flat = np.average([np.frombuffer(r["parameters"], np.float32) for r in rows], axis=0,
                              weights=[r["tokens"] for r in rows]).astype(np.float32)
    return flat


def score_documents(documents: DataFrame, parameters: np.ndarray | None = None) -> DataFrame:
    """The pseudo-likelihood of every row of `documents` (doc_id, text), under a network trained on all of them by default.

    Returns doc_id, n_tokens, log_likelihood (the sum over its tokens) and mean_log_likelihood, which is null for texts that
    are null or empty. Repeated rows are scored one by one; other columns are not read.
    """
    sent = documents.sparkSession.sparkContext.broadcast(train(documents) if parameters is None else parameters)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            codes, starts, lengths = _windows(batch["text"])
            distinct, place = np.unique(codes, return_inverse=True)
            total = sums(log_probabilities(sent.value, distinct)[place], starts, lengths)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths), pa.array(total),
                 pa.array(total / np.maximum(lengths, 1), mask=lengths == 0)],
                ["doc_id", "n_tokens", "log_likelihood", "mean_log_likelihood"])

    return documents.select("doc_id", "text").mapInArrow(
        scored, "doc_id long, n_tokens long, log_likelihood double, mean_log_likelihood double")
