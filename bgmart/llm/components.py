"""Connected components of a graph given as an edge table, by alternating star rewrites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bgmart.session import materialize


def _with_least(edges: DataFrame) -> DataFrame:
    """Every edge (a, b) with the least neighbour of a, itself included.

    The least neighbours are written first, so that both sides of the join are plain
    scans and adaptive execution can split a node that very many edges share.
    """
    least = materialize(edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least")), "least-neighbour")
    return edges.join(least, "a")


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one edge to a smaller node, or none and is that smaller node of others."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of `edges` (a long, b long): columns (id, component).

    A component's name is its least node. Each pass links every node's larger
    neighbours, then its smaller ones, to the least node near it; a graph is
    done when all its edges lead to their component's least node. Nodes that
    appear in no edge, and edges from a node to itself, have no row. Nulls are ignored.
    """
    edges = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = materialize(_with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                             .distinct(), "edges")
        smaller = _with_least(larger)
        edges = materialize(
            smaller.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                             F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
            .select("e.*").where("a != b").distinct(), "edges")
        if _are_stars(edges):
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
