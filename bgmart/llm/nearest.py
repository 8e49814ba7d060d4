"""Approximate nearest neighbours by inner product, from a permutation index.

Every vector is described by its PREFIX nearest of PIVOTS pivots, in order of nearness. An inverted file lists, for each
pivot, the vectors that name it and at which rank. A query collects the vectors that share pivots with it, ranks them by the
footrule distance of the two orders, and compares the first ones exactly.

So that near means a large inner product, vectors get one more component that brings all of them to the same
length. The index is cut into blocks of vectors, and the queries into blocks too; each pair of blocks is one group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS, PREFIX = 256, 64
#: Distinct vectors of each block compared exactly for a query.
CANDIDATES = 3000
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 2_000


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _ranked_pivots(nearness: np.ndarray) -> np.ndarray:
    """The columns with the largest values of each row, largest first."""
    return np.argsort(-nearness, axis=1, kind="stable")[:, :PREFIX]


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray,
                 k: int, candidates: int) -> list[tuple[int, int, float]]:
    """(query id, vector id, inner product) of the k nearest vectors that the index finds for each query."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    # Equal vectors are one entry of the index; k + 1 of their ids are all that a result can need.
    _, first, inverse = np.unique(np.ascontiguousarray(vectors).view(f"V{vectors.shape[1] * 8}").ravel(),
                                  return_index=True, return_inverse=True)
    members = np.argsort(inverse, kind="stable")
    bounds = np.concatenate([[0], np.cumsum(np.bincount(inverse))])
    distinct = vectors[first]

    longest = max((vectors ** 2).sum(axis=1).max(), (pivots ** 2).sum(axis=1).max())
    rest = [np.sqrt(np.maximum(longest - (x ** 2).sum(axis=1), 0)) for x in (distinct, pivots)]
    named = _ranked_pivots(distinct @ pivots.T + np.outer(*rest))
    depth = named.shape[1]
    posting = np.argsort(named.ravel(), kind="stable")
    rows, ranks = posting // depth, posting % depth
    start = np.searchsorted(named.ravel()[posting], np.arange(len(pivots) + 1))

    found = []
    for query_id, query, wanted in zip(query_ids.tolist(), queries, _ranked_pivots(queries @ pivots.T)):
        near = np.zeros(len(distinct))  # twice this is what a vector saves on the footrule distance of unlike orders
        for rank, pivot in enumerate(wanted):
            place = slice(start[pivot], start[pivot + 1])
            near[rows[place]] += depth - np.maximum(ranks[place], rank)
        # Copies of the same vector are compared once; vectors that share no pivot come last.
        best = np.argpartition(-near, candidates)[:candidates] if candidates < len(near) else np.arange(len(near))
        score = (distinct[best] * query).sum(axis=1)
        top = best[np.lexsort((first[best], -score))[:k + 1]]
        exact = (distinct[top] * query).sum(axis=1)
        hits = [(-s, int(ids[m])) for t, s in zip(top, exact.tolist())
                for m in members[bounds[t]:min(bounds[t + 1], bounds[t] + k + 1)] if ids[m] != query_id]
        found += [(query_id, i, -s) for s, i in sorted(hits)[:k]]
    return found


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, candidates: int = CANDIDATES) -> DataFrame:
    """The k nearest of `vectors` (vec_id, embedding) to each row of `queries` (the same columns), but the query's own vec_id.

    Returns query_id, rank (from 1), vec_id and score, the inner product in double precision. Ties go to the smaller vec_id. Vectors that are
    null, zero, or hold null or non-finite components take no part, on either side. Repeated rows of `vectors` are one vector each time;
    a vec_id that repeats in `queries` asks once, with the least of its vectors.
    Every vector is indexed; the pivots are a sample of a fixed size.
    """
    def sound(df: DataFrame) -> DataFrame:
        bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return df.select("vec_id", "embedding").where("vec_id is not null and embedding is not null").where(~bad).where(
            F.exists("embedding", lambda x: x != 0))

    vectors, queries = sound(vectors), sound(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(8 * PIVOTS).select("embedding").toArrow()
    spark = vectors.sparkSession
    n, m = vectors.count(), queries.count()
    if not n or not m:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    pivots = np.unique(_matrix(sample["embedding"]), axis=0)
    pivots = spark.sparkContext.broadcast(np.random.default_rng(5).permutation(pivots)[:PIVOTS])
    blocks, query_blocks = math.ceil(n / BLOCK_VECTORS), math.ceil(m / BLOCK_QUERIES)

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long")))).groupBy("block", "query_block")

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        rows = search_block(own["vec_id"].to_numpy(), _matrix(own["embedding"]), asked["vec_id"].to_numpy(),
                            _matrix(asked["embedding"]), pivots.value, k, candidates) if len(own) and len(asked) else []
        return pa.table({name: pa.array([r[c] for r in rows], kind) for c, (name, kind) in enumerate(
            (("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())))})

    found = dealt(vectors, "block", blocks, "query_block", query_blocks).cogroup(
        dealt(queries, "query_block", query_blocks, "block", blocks)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
