"""Reading and writing shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bgmart.session import materialize

__all__ = ["materialize", "read"]


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a data root, by any path that Spark can open."""
    return spark.read.parquet(f"{root}/{name}.parquet")
