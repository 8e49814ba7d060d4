"""Prepares a corpus for training: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bgmart.llm.contamination import drop_contaminated
from bgmart.llm.language import keep_identified_documents
from bgmart.llm.near_duplicates import keep_one_of_each
from bgmart.llm.packing import pack_documents
from bgmart.llm.quality import keep_good_documents
from bgmart.llm.tables import materialize, read


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that read unlike trusted text in their language."""
    return keep_good_documents(docs, read(spark, sf_dir, "labels"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are in no known language; languages are learned from the documents' own labels."""
    return keep_identified_documents(docs, docs)


def no_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the remaining documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("good_quality", good_quality),
    ("known_language", known_language),
    ("no_near_duplicates", no_near_duplicates),
    ("no_benchmark_text", no_benchmark_text),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data root; what each stage returns is written before the next reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace("_", "-"))
    return docs
