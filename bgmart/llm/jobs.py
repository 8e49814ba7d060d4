"""The corpus jobs over a data root: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bgmart.llm.collocations import collocations
from bgmart.llm.contamination import find_contamination
from bgmart.llm.language import identify_language
from bgmart.llm.near_duplicates import near_duplicates
from bgmart.llm.nearest import nearest_neighbours
from bgmart.llm.packing import pack_documents
from bgmart.llm.pseudo_likelihood import score_documents
from bgmart.llm.quality import classify_quality
from bgmart.llm.tables import read
from bgmart.llm.token_files import read_token_files, write_token_files
from bgmart.llm.tokens import tokenizer_path
from bgmart.llm.toxicity import score_toxicity
from bgmart.session import scratch_dir


def deduplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(read(spark, root, "documents"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """The perplexity of every document, and whether it is good enough to keep."""
    return classify_quality(read(spark, root, "documents"), read(spark, root, "labels"))


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_contamination(read(spark, root, "documents"), read(spark, root, "benchmark"))


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    `held_out` marks the third whose language and text nothing was learned from, by which accuracy can be measured.
    """
    documents = read(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return identify_language(documents, documents.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in training sequences of several lengths."""
    return pack_documents(read(spark, root, "documents"))


def round_trip_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes every document to token files and reads them back: where each starts, its length and its ids' digest."""
    path = scratch_dir(spark, "token-files")
    write_token_files(read(spark, root, "documents"), path, tokenizer_path("word_bpe_49k.json"))
    return read_token_files(spark, path, digest=True)


def search_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    vectors = read(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def score_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How well each document is predicted from both sides, by a network trained on all of them."""
    return score_documents(read(spark, root, "documents"))


def mine_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language that hold together best."""
    return collocations(read(spark, root, "documents"))


def judge_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic, learned from two thirds of them; `held_out` marks the others."""
    documents, labels = read(spark, root, "documents"), read(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return score_toxicity(documents, documents.where(~held_out), labels.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")
