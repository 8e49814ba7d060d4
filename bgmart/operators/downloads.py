"""Attachment download outcomes and their roll-up into record status.

The fetcher's responses are already landed (one row per attachment link);
classifying them is a left join and a first-match `when` chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bgmart import config
from bgmart.functions.text import file_suffix, mime_type, store_relative_path
from bgmart.sources.store import hashes_of, pdf_page_objects


def _outcome(exists, body, fetch_status, has_bytes, force: bool):
    """First matching rule gives the download status."""
    b = F.coalesce(body, F.lit(""))
    not_found = (b.contains("File with uid") & b.contains("not found")) | (
        b.contains("Файл с uid") & b.contains("не найден")
    )
    rules = [] if force else [(exists, "SKIPPED_EXISTS")]
    rules += [
        (not_found, "FAILED_NOT_FOUND"),
        (b.contains('status":"ERROR'), "FAILED_ERROR_PAGE"),
        (fetch_status == "STALLED", "FAILED_STALLED"),
        (fetch_status == "TIMEOUT", "FAILED_TIMEOUT"),
        (~F.coalesce(has_bytes, F.lit(False)), "FAILED_MISSING"),
    ]
    chain = F.when(rules[0][0], F.lit(rules[0][1]))
    for cond, status in rules[1:]:
        chain = chain.when(cond, F.lit(status))
    return chain.otherwise(F.lit("DOWNLOADED"))


def stored_keys(files: DataFrame, store_idx: DataFrame) -> DataFrame:
    """(id, file_index) of manifest rows whose stored file is present in the store."""
    keyed = files.select("id", "file_index", F.when(F.col("stored_path") != "", store_relative_path("stored_path")).alias("_rel"))
    return keyed.join(store_idx, keyed["_rel"] == store_idx["rel_path"], "left_semi").select("id", "file_index").distinct()


def classify_downloads(responses: DataFrame, files: DataFrame, store_idx: DataFrame, force: bool = False) -> DataFrame:
    """The download status of every fetcher response, first rule that holds."""
    exists = stored_keys(files, store_idx).withColumn("_exists", F.lit(True))
    r = responses.join(exists, ["id", "file_index"], "left")
    has_bytes = F.octet_length("content") > 0
    status = _outcome(F.coalesce("_exists", F.lit(False)), F.col("body"), F.col("fetch_status"), has_bytes, force)
    return r.select("id", "file_index", status.alias("download_status"))


def finalize_downloads(manifest: DataFrame, responses: DataFrame, blobs: DataFrame, force: bool = False) -> DataFrame:
    """Manifest rows of a new run completed with download status, name, MIME type, hash and pages.

    A file already in the store is skipped and fingerprinted from the store; a
    fresh download is fingerprinted from the delivered bytes; a missing
    suffix is taken from the delivered file name; failures blank the stored
    name, path, MIME type and hash. Stored and delivered bytes are reduced to
    a hash and a page count in their scan stages, so no file bytes cross a
    shuffle. `blobs` may be the store's kept fingerprints instead of the store.
    """
    m = manifest.withColumn("_rel", store_relative_path("stored_path"))
    stored = hashes_of(blobs).select(
        "rel_path", F.struct(F.col("content_sha256").alias("h"), F.col("pdf_pages").alias("p")).alias("s"))
    resp = responses.select(
        "id", "file_index", "body", "delivered_name", "fetch_status",
        F.sha2("content", 256).alias("_resp_sha"), (F.octet_length("content") > 0).alias("_has_bytes"),
        pdf_page_objects("content").alias("_resp_pages"),
    )
    # A file has one manifest row, so of repeated responses the one that brought bytes counts, then one that was OK;
    # the remaining fields only settle ties.
    rank = F.struct(F.coalesce("_has_bytes", F.lit(False)), F.col("fetch_status") == "OK",
                    *[c for c in resp.columns if c not in ("id", "file_index")])
    resp = resp.groupBy("id", "file_index").agg(F.max(rank).alias("r")).select(
        "id", "file_index", *[F.col(f"r.{c}") for c in resp.columns if c not in ("id", "file_index", "_has_bytes")],
        F.col("r.col1").alias("_has_bytes"))
    j = m.join(stored, m["_rel"] == stored["rel_path"], "left").join(resp, ["id", "file_index"], "left")
    exists = F.col("s").isNotNull()
    status = _outcome(exists, F.col("body"), F.col("fetch_status"), F.col("_has_bytes"), force)
    delivered_suffix = file_suffix(F.coalesce("delivered_name", F.lit("")))
    own_suffix = file_suffix(F.col("stored_filename"))
    final_name = F.when(
        (own_suffix == "") & (delivered_suffix != ""), F.concat("stored_filename", delivered_suffix)
    ).otherwise(F.col("stored_filename"))
    final_path = F.when(
        (own_suffix == "") & (delivered_suffix != ""), F.concat("stored_path", delivered_suffix)
    ).otherwise(F.col("stored_path"))
    j = j.withColumn("download_status", status)
    failed = F.col("download_status").startswith("FAILED")
    skipped = F.col("download_status") == "SKIPPED_EXISTS"
    name = F.when(failed, F.lit("")).when(skipped, F.col("stored_filename")).otherwise(final_name)
    path = F.when(failed, F.lit("")).when(skipped, F.col("stored_path")).otherwise(final_path)
    is_pdf = F.lower(name).endswith(".pdf")
    pages = F.when(is_pdf & skipped, F.col("s.p")).when(is_pdf & ~failed, F.col("_resp_pages"))
    return j.select(
        "run_id", "id", "file_index",
        name.alias("stored_filename"),
        path.alias("stored_path"),
        "original_filename", "download_url", "document_index", "document_number",
        F.coalesce(pages, F.lit(0)).cast("int").alias("page_count"),
        F.when(failed, F.lit("")).otherwise(mime_type(name)).alias("mime_type"),
        "download_status",
        F.when(failed, F.lit("")).when(skipped, F.col("s.h")).otherwise(F.col("_resp_sha")).alias("sha256"),
    )


def roll_up_failures(guarantees: DataFrame, files: DataFrame) -> DataFrame:
    """Record status after attachment failures.

    With k failed of n files of the same (id, run_id): k = n gives ERROR;
    0 < k < n turns OK into PARTIAL; either appends 'Attachment failures: k/n'
    to the warnings. No files or no failures leave the row unchanged. File
    counts are a partial aggregation per (id, run_id) before the join.
    """
    counts = files.dropDuplicates().groupBy("id", "run_id").agg(
        F.count("*").alias("n"), F.count_if(F.col("download_status").startswith("FAILED")).alias("k")
    )
    g = guarantees.dropDuplicates().join(counts, ["id", "run_id"], "left")
    hit = F.coalesce(F.col("k"), F.lit(0)) > 0
    note = F.format_string(config.WARN_ATTACHMENT_FAILURES.replace("{k}", "%d").replace("{n}", "%d"), "k", "n")
    status = (
        F.when(hit & (F.col("k") == F.col("n")), F.lit("ERROR"))
        .when(hit & (F.col("status") == "OK"), F.lit("PARTIAL"))
        .otherwise(F.col("status"))
    )
    warnings = F.when(hit, F.array_append(F.coalesce("warnings", F.array().cast("array<string>")), note)).otherwise(
        F.col("warnings")
    )
    return g.withColumn("status", status).withColumn("warnings", warnings).drop("n", "k")


def run_summary(guarantees: DataFrame, files: DataFrame) -> DataFrame:
    """Per run: distinct records in each status (zero-filled) and the run's file rows."""
    g = guarantees.dropDuplicates()
    per_status = g.groupBy("run_id").agg(
        *[F.count_distinct(F.when(F.col("status") == s, F.col("id"))).alias(s.lower()) for s in config.STATUSES]
    )
    file_rows = files.dropDuplicates().groupBy("run_id").agg(F.count("*").alias("files"))
    out = per_status.join(file_rows, "run_id", "left")
    return out.select(
        F.col("run_id").cast("long"),
        *[F.col(s.lower()).cast("long").alias(s.lower()) for s in ["OK", "PARTIAL", "ERROR", "TIMEOUT", "MISSING"]],
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
    )
