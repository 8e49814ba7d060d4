"""Landed card pages: one row per fetch and page kind, with validity and soft-404 flags."""

from __future__ import annotations

import re

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bgmart import config

GENERAL = "generalInformation"
DOCUMENTS = "document-info"


def read_pages(landing: DataFrame) -> DataFrame:
    """Unpivots the two pages of each landed fetch.

    One row per fetch and non-null page: fetch_id, id, page_kind, html, valid.
    A page that is not valid UTF-8 keeps its row with valid false and html null;
    repeated fetches of one id stay separate rows.
    """
    pages = F.array(
        F.struct(F.lit(GENERAL).alias("page_kind"), F.col("general_html").alias("raw")),
        F.struct(F.lit(DOCUMENTS).alias("page_kind"), F.col("documents_html").alias("raw")),
    )
    return (
        landing.select("fetch_id", "id", F.inline(pages))
        .filter(F.col("raw").isNotNull())
        .select(
            "fetch_id",
            "id",
            "page_kind",
            F.when(F.is_valid_utf8("raw"), F.col("raw")).alias("html"),
            F.is_valid_utf8("raw").alias("valid"),
        )
    )


def flag_missing_pages(landing: DataFrame, phrase: str = config.MISSING_PAGE_PHRASE) -> DataFrame:
    """Soft-404 flag per fetch and non-null page: the raw text contains `phrase` (case-sensitive)."""
    pages = F.array(
        F.struct(F.lit(GENERAL).alias("page_kind"), F.col("general_html").alias("raw")),
        F.struct(F.lit(DOCUMENTS).alias("page_kind"), F.col("documents_html").alias("raw")),
    )
    return (
        landing.select("fetch_id", F.inline(pages))
        .filter(F.col("raw").isNotNull())
        .select("fetch_id", "page_kind", F.col("raw").contains(phrase).alias("is_missing"))
    )


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, for use inside a task, and the folder's path on it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))


def _empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files without content of a folder, which Spark's file sources leave out. Only names and sizes are read."""
    def listed(batches):
        system, path = file_system(folder)
        for _ in batches:
            found = [x for x in system.get_file_info(fs.FileSelector(path)) if x.is_file and x.size == 0]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.path for x in found], pa.string()), pa.array([b""] * len(found), pa.binary()),
                 pa.array([x.mtime for x in found], pa.timestamp("us", tz="UTC"))], ["path", "content", "modificationTime"])

    return spark.range(1, numPartitions=1).mapInArrow(listed, "path string, content binary, modificationTime timestamp")


def read_page_files(spark: SparkSession, directory: str) -> DataFrame:
    """Saved card pages named '{page kind}_{id}.html' in a folder: id, page_kind, content and saved_at.

    The content is given as bytes, since a file may not be valid UTF-8. Files with other names are left out.
    """
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    pattern = rf"^({GENERAL}|{DOCUMENTS})_(\d+)\.html$"
    filled = spark.read.format("binaryFile").option("pathGlobFilter", "*.html").load(directory)
    return (
        filled.select("path", "content", "modificationTime").unionByName(_empty_files(spark, directory))
        .withColumn("id", F.regexp_extract(name, pattern, 2).try_cast("long"))
        .where("id is not null")
        .select("id", F.regexp_extract(name, pattern, 1).alias("page_kind"), "content",
                F.col("modificationTime").alias("saved_at"))
    )
