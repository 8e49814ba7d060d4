"""Latest versions of records and the file audits over their manifests.

A record's latest version is its guarantees row with the greatest run_id, then
fetched_at, whatever its status: a later failure hides an earlier success.
Its attribute and file rows are those of the same (id, run_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bgmart.functions.text import store_relative_path, warnings_json

#: Tasks over which the rows of one content hash are spread.
SALTS = 16
GUARANTEE_COLUMNS = ["run_id", "id", "status", "general_url", "documents_url", "fetched_at", "warnings", "error"]


def latest_per_id(guarantees: DataFrame) -> DataFrame:
    """The latest guarantees row of every id.

    `row_number() = 1` plans as a per-partition WindowGroupLimit before the
    shuffle, so each task forwards at most one row per id. Ties on
    (run_id, fetched_at) are broken by status and error for repeatability.
    """
    w = Window.partitionBy("id").orderBy(
        F.desc("run_id"), F.desc("fetched_at"), F.asc_nulls_last("status"), F.asc_nulls_last("error")
    )
    return guarantees.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def latest_keys(guarantees: DataFrame) -> DataFrame:
    """(id, run_id) of each id's latest version: the greatest run_id, by partial aggregation."""
    return guarantees.groupBy("id").agg(F.max("run_id").alias("run_id"))


def align_to_latest(child: DataFrame, guarantees: DataFrame) -> DataFrame:
    """Rows of an attributes or files table that belong to a latest version.

    A left-semi join on (id, run_id); a record with many rows in one run is a
    skewed join key, which adaptive execution splits.
    """
    return child.join(latest_keys(guarantees), ["id", "run_id"], "left_semi")


def latest_files(files: DataFrame, guarantees: DataFrame) -> DataFrame:
    """Distinct file rows of the latest versions (exact repeats once)."""
    return align_to_latest(files, guarantees).dropDuplicates()


def _spread_nulls(rel_path: str) -> Column:
    """A join key that equals a path, or for rows without one a text that no path equals, other for most files.

    Rows without a path would otherwise share the null key and meet in one task.
    """
    return F.coalesce(F.col(rel_path), F.concat(F.lit("\0"), F.xxhash64("id", "file_index").cast("string")))


def with_store_match(files: DataFrame, store_idx: DataFrame) -> DataFrame:
    """Adds file_exists and size_bytes by matching stored_path to the store index.

    The match is on the part after 'attachments/'; an empty stored_path never
    matches.
    """
    keyed = files.withColumn(
        "_rel", F.when(F.col("stored_path") != F.lit(""), store_relative_path("stored_path"))
    )
    joined = keyed.join(store_idx, _spread_nulls("_rel") == store_idx["rel_path"], "left")
    return joined.withColumn("file_exists", F.col("rel_path").isNotNull()).withColumnRenamed(
        "size", "size_bytes"
    ).drop("_rel", "rel_path")


def attach_file_stats(files: DataFrame, guarantees: DataFrame, store_idx: DataFrame) -> DataFrame:
    """Latest manifest rows with file_exists and size_bytes (null when absent)."""
    return with_store_match(latest_files(files, guarantees), store_idx)


def missing_files(files: DataFrame, guarantees: DataFrame, store_idx: DataFrame) -> DataFrame:
    """Latest manifest rows whose stored file is empty-named or absent, failed downloads included."""
    keyed = latest_files(files, guarantees).withColumn(
        "_rel", F.when(F.col("stored_path") != F.lit(""), store_relative_path("stored_path"))
    )
    return keyed.join(store_idx, _spread_nulls("_rel") == store_idx["rel_path"], "left_anti").drop("_rel")


def duplicate_files(files: DataFrame, guarantees: DataFrame) -> DataFrame:
    """Every latest manifest row whose non-empty sha256 occurs in more than one row.

    Copies are counted per hash by a partial aggregation and joined back on the
    hash and a salt, so the rows of a hash that a large share of files has (a standard
    form) are spread over SALTS tasks.
    """
    hashed = latest_files(files, guarantees).filter(
        F.col("sha256").isNotNull() & (F.col("sha256") != F.lit(""))
    )
    copies = hashed.groupBy("sha256").agg(F.count("*").alias("copies")).filter("copies > 1")
    salt = F.pmod(F.xxhash64("id", "file_index"), F.lit(SALTS))
    copies = copies.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    return hashed.withColumn("_salt", salt).join(copies, ["sha256", "_salt"]).select("sha256", "id", "file_index", "stored_path", "copies")


def unique_content(files: DataFrame, guarantees: DataFrame, store_idx: DataFrame, blobs: DataFrame) -> DataFrame:
    """Existing latest files and their distinct contents, hashing files whose recorded hash is blank."""
    existing = with_store_match(latest_files(files, guarantees), store_idx).filter("file_exists")
    return _with_effective_hash(existing, blobs).agg(
        F.count("*").alias("existing"), F.count_distinct("effective_sha256").alias("distinct_hashes")
    )


def _with_effective_hash(existing: DataFrame, blobs: DataFrame, hash_if=None) -> DataFrame:
    """effective_sha256: the recorded hash, or the content hash of the stored file when blank.

    Only blank-hash rows that also meet `hash_if`, when given, look up the stored file.
    `blobs` may be the store's kept fingerprints instead of the store.
    """
    from bgmart.sources.store import hashes_of

    blank = F.col("sha256").isNull() | (F.col("sha256") == F.lit(""))
    if hash_if is not None:
        blank = blank & hash_if
    keyed = existing.withColumn("_rel", F.when(blank, store_relative_path("stored_path")))
    store_hash = hashes_of(blobs)
    joined = keyed.join(store_hash, _spread_nulls("_rel") == store_hash["rel_path"], "left")
    return joined.withColumn(
        "effective_sha256", F.when(blank, F.col("content_sha256")).otherwise(F.col("sha256"))
    ).drop("_rel", "rel_path", "content_sha256", "pdf_pages")


def storage_totals(file_stats: DataFrame) -> DataFrame:
    """Total bytes, bytes of fresh downloads and files with positive size over file stats rows."""
    return file_stats.agg(
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
        F.coalesce(
            F.sum(F.when(F.col("download_status") == "DOWNLOADED", F.col("size_bytes"))), F.lit(0)
        ).cast("long").alias("downloaded_bytes"),
        F.count_if(F.col("size_bytes") > 0).cast("long").alias("nonzero_files"),
    )


def attachment_audit(files: DataFrame, guarantees: DataFrame, store_idx: DataFrame, blobs: DataFrame) -> DataFrame:
    """Store-against-manifest audit as (metric, value) rows, in one aggregation over the latest files.

    Metrics: files, existing, missing, total_bytes, downloaded_bytes,
    nonzero_files, distinct_hashes and duplicate_rows (existing rows whose
    effective hash occurs more than once). Rows are grouped by the effective
    hash of existing files (null for the others and for blank hashes), with
    every total carried as a partial sum, so the null group and a hash shared
    by many files collapse map-side; one global sum then gives all metrics.
    """
    stats = with_store_match(latest_files(files, guarantees), store_idx)
    rows = _with_effective_hash(stats, blobs, hash_if=F.col("file_exists"))
    exists, size = F.col("file_exists"), F.col("size_bytes")
    eff = F.col("effective_sha256")
    key = F.when(exists & eff.isNotNull() & (eff != F.lit("")), eff)
    per_hash = rows.groupBy(key.alias("h")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(exists).alias("existing"),
        F.sum(F.when(exists, size)).alias("total_bytes"),
        F.sum(F.when(exists & (F.col("download_status") == "DOWNLOADED"), size)).alias("downloaded_bytes"),
        F.count_if(exists & (size > 0)).alias("nonzero_files"),
    )
    h = F.col("h")
    totals = per_hash.agg(
        F.coalesce(F.sum("files"), F.lit(0)).alias("files"),
        F.coalesce(F.sum("existing"), F.lit(0)).alias("existing"),
        F.coalesce(F.sum(F.col("files") - F.col("existing")), F.lit(0)).alias("missing"),
        F.coalesce(F.sum("total_bytes"), F.lit(0)).alias("total_bytes"),
        F.coalesce(F.sum("downloaded_bytes"), F.lit(0)).alias("downloaded_bytes"),
        F.coalesce(F.sum("nonzero_files"), F.lit(0)).alias("nonzero_files"),
        F.count_if(h.isNotNull()).alias("distinct_hashes"),
        F.coalesce(F.sum(F.when(h.isNotNull() & (F.col("existing") > 1), F.col("existing"))), F.lit(0))
        .alias("duplicate_rows"),
    )
    return metric_rows(totals, ["files", "existing", "missing", "total_bytes", "downloaded_bytes", "nonzero_files",
                                "distinct_hashes", "duplicate_rows"])


def metric_rows(one_row: DataFrame, metrics: list[str], value_type: str = "long") -> DataFrame:
    """A one-row aggregate turned into (metric, value) rows."""
    return one_row.select(
        F.inline(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast(value_type).alias("value")) for m in metrics])
        )
    )


def snapshot_tables(guarantees: DataFrame, attributes: DataFrame, files: DataFrame, store_idx: DataFrame):
    """The three snapshot tables: latest guarantees rows, their attributes and their files with file_exists."""
    latest = latest_per_id(guarantees.dropDuplicates())
    attrs = align_to_latest(attributes, guarantees)
    file_rows = with_store_match(latest_files(files, guarantees), store_idx).drop("size_bytes")
    return latest, attrs, file_rows


def csv_ready(df: DataFrame) -> DataFrame:
    """Warnings as JSON array text so a table can be written as CSV."""
    if "warnings" in df.columns:
        df = df.withColumn("warnings", warnings_json("warnings"))
    return df
