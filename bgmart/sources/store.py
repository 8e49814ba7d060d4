"""The attachment store: listing, relative names and the join index of stored files.

The store is a `binaryFile`-shaped table (path, modificationTime, length,
content). `length` is the byte size of `content` (as the binaryFile source
reports it), so size-only audits never read the file bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bgmart.functions.text import store_relative_path
from bgmart.session import materialize
from bgmart.sources.tables import path_exists


def read_store(spark: SparkSession, directory: str, with_content: bool = True) -> DataFrame:
    """Lists an attachment folder recursively as a store table."""
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(directory)
    if not with_content:
        df = df.drop("content")
    return df


def scan_attachments(blobs: DataFrame) -> DataFrame:
    """Visible stored files: non-empty, with no folder or name starting '_' or '.'.

    Returns path, rel_path (after 'attachments/'), id (first folder as a number,
    null if not digits), file_name (last segment) and length.
    """
    rel = store_relative_path("path")
    first = F.regexp_extract(rel, r"^([^/]*)/", 1)
    return (
        blobs.filter((F.col("length") > 0) & ~F.col("path").rlike(r"/[_.]"))
        .select(
            "path",
            rel.alias("rel_path"),
            F.when(first.rlike(r"^\d+$"), first.try_cast("long")).alias("id"),
            F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
            "length",
        )
    )


def store_index(blobs: DataFrame) -> DataFrame:
    """One row per store-relative name of a non-empty stored file: (rel_path, size).

    Aggregating on the join key keeps the later join to manifests on the same
    hash partitioning, so deduplication costs no extra shuffle.
    """
    return (
        blobs.filter(F.col("length") > 0)
        .select(store_relative_path("path").alias("rel_path"), "path", "length")
        .filter(F.col("rel_path").isNotNull())
        .groupBy("rel_path")
        .agg(F.min_by("length", "path").alias("size"))
    )


PDF_PAGE = r"/Type\s*/Page(?![A-Za-z0-9])"


def pdf_page_objects(content) -> "F.Column":
    """Page objects counted in the bytes read as Latin-1, or null when uncountable.

    Files with object streams or incremental updates (more than one '%%EOF')
    hide or repeat page objects, so they, and files with no page object, get
    null.
    """
    text = F.decode(content, "ISO-8859-1")
    pages = F.regexp_count(text, F.lit(PDF_PAGE))
    readable = ~text.contains("/ObjStm") & (F.regexp_count(text, F.lit("%%EOF")) <= 1) & (pages > 0)
    return F.when(readable, pages.cast("int"))


def _fingerprints(blobs: DataFrame, *known_by: str) -> DataFrame:
    """Hash of every non-empty stored file, and page count of every PDF, computed where the bytes are read.

    `known_by` names the columns kept beside them, by default the path.
    """
    is_pdf = F.lower(F.col("path")).endswith(".pdf")
    return blobs.filter(F.col("length") > 0).select(
        *(known_by or ["path"]), F.sha2("content", 256).alias("content_sha256"),
        F.when(is_pdf, pdf_page_objects(F.col("content"))).alias("pdf_pages"))


def refresh_fingerprints(blobs: DataFrame, location: str) -> DataFrame:
    """The fingerprints of a store, kept as a table at `location`; only new and changed files are read.

    A file is known by its path, length and modification time. If all are known, no content is read at all.
    The result can stand in for the store wherever names, sizes, hashes and page counts are enough.
    """
    key = ["path", "length", "modificationTime"]
    listing, new = blobs.filter(F.col("length") > 0).select(*key), _fingerprints(blobs, *key)
    table = blobs.sparkSession.read.schema(new.schema)
    if path_exists(blobs.sparkSession, location):
        unknown = materialize(listing.join(table.parquet(location), key, "left_anti"), "new-files")
        new = None if unknown.isEmpty() else new.join(unknown, key, "left_semi")
    if new is not None:
        new.write.mode("append").parquet(location)
    return table.parquet(location).dropDuplicates(key).join(listing, key, "left_semi")


def hashes_of(store: DataFrame) -> DataFrame:
    """(rel_path, content_sha256, pdf_pages) of every non-empty stored file.

    `store` is the store itself or its kept fingerprints (`refresh_fingerprints`). No file bytes cross a shuffle,
    and a query that drops one of the two results does not compute it.
    """
    prints = store if "content_sha256" in store.columns else _fingerprints(store)
    return prints.withColumn("rel_path", store_relative_path("path")).where("rel_path is not null").groupBy("rel_path").agg(
        F.min_by("content_sha256", "path").alias("content_sha256"),
        F.min_by("pdf_pages", "path").alias("pdf_pages"))


def fingerprint_files(blobs: DataFrame) -> DataFrame:
    """Lower-case hex SHA-256 of every non-empty stored file: (path, sha256)."""
    return blobs.filter(F.col("length") > 0).select("path", F.sha2("content", 256).alias("sha256"))


def count_pdf_pages(blobs: DataFrame) -> DataFrame:
    """Pages of every non-empty stored '.pdf' file (any case); other or uncountable files get null."""
    is_pdf = F.lower(F.col("path")).endswith(".pdf")
    return blobs.filter(F.col("length") > 0).select(
        "path", F.when(is_pdf, pdf_page_objects(F.col("content"))).alias("page_count")
    )


def attachment_census(blobs: DataFrame) -> DataFrame:
    """Files and distinct contents per lower-cased extension, plus '*' for the whole store.

    Every non-empty stored file counts, staging folders included. One
    aggregation with rollup gives the per-extension rows and the total.
    """
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    ext = F.coalesce(F.lower(F.nullif(F.regexp_extract(name, r"\.([^.]+)$", 1), F.lit(""))), F.lit("(no_ext)"))
    per_file = blobs.filter(F.col("length") > 0).select(ext.alias("extension"), F.sha2("content", 256).alias("h"))
    return (
        per_file.rollup("extension")
        .agg(F.count("*").alias("files"), F.count_distinct("h").alias("distinct_contents"))
        .select(F.coalesce("extension", F.lit("*")).alias("extension"), "files", "distinct_contents")
    )
