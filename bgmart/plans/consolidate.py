"""Consolidation jobs over a data root: latest versions, file audits and the datamart.

Each job takes a session and the folder holding the tables
(`{root}/{name}.parquet`) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bgmart import config
from bgmart.operators import datamart as DM
from bgmart.operators import snapshot as SN
from bgmart.session import scratch_dir
from bgmart.sources import sinks as SK
from bgmart.sources import store as ST
from bgmart.sources.packed import pack_store as pack
from bgmart.sources.tables import read_table


def _tables(spark: SparkSession, root: str, *names: str):
    return [read_table(spark, root, n) for n in names]


def latest_per_id(spark: SparkSession, root: str) -> DataFrame:
    """Each record's latest version: id, run_id, status."""
    (g,) = _tables(spark, root, "guarantees")
    return SN.latest_per_id(g).select("id", "run_id", "status")


def snapshot_latest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the latest-version snapshot and returns its guarantees table.

    The three snapshot tables (latest guarantees rows, their attributes, their
    files with file_exists) are exported as CSV with a header, warnings as
    JSON array text, under `out` (default: a fresh folder of the shared
    checkpoint root). The guarantees table is also kept as Parquet, and the
    returned rows are read from that written copy.
    """
    g, a, f, b = _tables(spark, root, "guarantees", "attributes", "guarantee_files", "attachment_blobs")
    latest, attrs, files = SN.snapshot_tables(g, a, f, ST.store_index(b))
    out = out or scratch_dir(spark, "snapshot")
    SK.export_table(attrs, f"{out}/attributes_latest", ("csv",))
    SK.export_table(files, f"{out}/files_latest", ("csv",))
    written = SK.write_with_csv(spark, {"guarantees_latest": latest.select(*SN.GUARANTEE_COLUMNS)}, out)
    return written["guarantees_latest"]


def align_to_latest(spark: SparkSession, root: str) -> DataFrame:
    """Attribute rows of the latest versions, repeats kept."""
    g, a = _tables(spark, root, "guarantees", "attributes")
    return SN.align_to_latest(a, g).select(
        "run_id", "id", "section", "field_name", "field_value", "document_index", "ordinal"
    )


def attach_file_stats(spark: SparkSession, root: str) -> DataFrame:
    """Latest manifest rows with file existence and size."""
    g, f, b = _tables(spark, root, "guarantees", "guarantee_files", "attachment_blobs")
    return SN.attach_file_stats(f, g, ST.store_index(b)).select(
        "run_id", "id", "file_index", "stored_path", "file_exists", "size_bytes"
    )


def missing_files(spark: SparkSession, root: str) -> DataFrame:
    """Latest manifest rows whose stored file is absent."""
    g, f, b = _tables(spark, root, "guarantees", "guarantee_files", "attachment_blobs")
    return SN.missing_files(f, g, ST.store_index(b)).select(
        "run_id", "id", "file_index", "stored_path", "download_status"
    )


def duplicate_files(spark: SparkSession, root: str) -> DataFrame:
    """Latest manifest rows sharing a non-empty hash with another row."""
    g, f = _tables(spark, root, "guarantees", "guarantee_files")
    return SN.duplicate_files(f, g)


def known_store(blobs: DataFrame, fingerprints: str | None) -> DataFrame:
    """The store, or in its place the table of file hashes and page counts kept at `fingerprints`, brought up to date."""
    return ST.refresh_fingerprints(blobs, fingerprints) if fingerprints else blobs


def unique_content(spark: SparkSession, root: str, fingerprints: str | None = None) -> DataFrame:
    """Existing latest files and their distinct contents; `fingerprints` as in `attachment_audit`."""
    g, f, b = _tables(spark, root, "guarantees", "guarantee_files", "attachment_blobs")
    b = known_store(b, fingerprints)
    return SN.unique_content(f, g, ST.store_index(b), b)


def storage_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stored bytes, fresh-download bytes and non-empty files over latest manifests."""
    g, f, b = _tables(spark, root, "guarantees", "guarantee_files", "attachment_blobs")
    return SN.storage_totals(SN.attach_file_stats(f, g, ST.store_index(b)))


def attachment_audit(spark: SparkSession, root: str, fingerprints: str | None = None) -> DataFrame:
    """The store audited against the latest manifests, one row per metric.

    `fingerprints` names a table of file hashes kept from audit to audit, by which unchanged files are not read again.
    """
    g, f, b = _tables(spark, root, "guarantees", "guarantee_files", "attachment_blobs")
    b = known_store(b, fingerprints)
    return SN.attachment_audit(f, g, ST.store_index(b), b)


def pack_store(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Packs the store's distinct contents into few large files under `out` (default: a fresh folder of the shared checkpoint root)."""
    (b,) = _tables(spark, root, "attachment_blobs")
    return pack(b, out or scratch_dir(spark, "packed-store"))


def attachment_census(spark: SparkSession, root: str) -> DataFrame:
    """Files and distinct contents per extension of the store alone."""
    (b,) = _tables(spark, root, "attachment_blobs")
    return ST.attachment_census(b)


def scan_attachments(spark: SparkSession, root: str) -> DataFrame:
    """Visible stored files with relative path, id, name and size."""
    (b,) = _tables(spark, root, "attachment_blobs")
    return ST.scan_attachments(b)


def fingerprint_files(spark: SparkSession, root: str) -> DataFrame:
    """Content hash of every stored file."""
    (b,) = _tables(spark, root, "attachment_blobs")
    return ST.fingerprint_files(b)


def count_pdf_pages(spark: SparkSession, root: str) -> DataFrame:
    """Page counts of stored PDFs; null for other or uncountable files."""
    (b,) = _tables(spark, root, "attachment_blobs")
    return ST.count_pdf_pages(b)


def _latest_attrs(spark: SparkSession, root: str) -> DataFrame:
    g, a = _tables(spark, root, "guarantees", "attributes")
    return DM.latest_attributes(a, g, blank_as_null=False)


def pivot_document_meta(spark: SparkSession, root: str) -> DataFrame:
    """One row per latest revision with publication, revision state and number."""
    return DM.pivot_document_meta(_latest_attrs(spark, root)).select(
        "id", "document_index", "published", "redaction", "number"
    )


def current_documents(spark: SparkSession, root: str) -> DataFrame:
    """Revisions in force of each latest record."""
    return DM.current_documents(DM.pivot_document_meta(_latest_attrs(spark, root)))


def _chosen(spark: SparkSession, root: str):
    g, a, f, b = _tables(spark, root, "guarantees", "attributes", "guarantee_files", "attachment_blobs")
    doc_meta = DM.pivot_document_meta(DM.latest_attributes(a, g))
    stats = SN.attach_file_stats(f, g, ST.store_index(b))
    return g, DM.choose_file(stats, doc_meta)


def choose_file(spark: SparkSession, root: str) -> DataFrame:
    """One authoritative existing file per latest record."""
    _, chosen = _chosen(spark, root)
    return chosen.select("id", "file_index", "document_index", "stored_filename", "stored_path", "sha256")


def restrict_to_selected(spark: SparkSession, root: str) -> DataFrame:
    """Latest guarantees rows of records with a chosen file."""
    g, chosen = _chosen(spark, root)
    return DM.restrict_to_selected(SN.latest_per_id(g), chosen).select("id", "run_id", "status")


def selected_document_meta(spark: SparkSession, root: str) -> DataFrame:
    """Publication time, revision state and number of each chosen file's document."""
    _, chosen = _chosen(spark, root)
    return DM.selected_document_meta(chosen)


def pick_attributes(spark: SparkSession, root: str) -> DataFrame:
    """The bank's tax id of each latest record, by label priority."""
    return DM.pick_attributes(_latest_attrs(spark, root), config.SECTION_BANK, ["ИНН"])


def pick_by_prefix(spark: SparkSession, root: str) -> DataFrame:
    """The first table amount field ('Денежная сумма, ...') of each latest record, with its label."""
    return DM.pick_by_prefix(_latest_attrs(spark, root), config.SECTION_TERMS, config.AMOUNT_PREFIX)


def datamart(spark: SparkSession, root: str) -> DataFrame:
    """The datamart with its helper column (chosen file size) kept for the analyses."""
    g, a, f, b = _tables(spark, root, "guarantees", "attributes", "guarantee_files", "attachment_blobs")
    return DM.build_wide_table(g, a, f, ST.store_index(b))


def build_wide_table(spark: SparkSession, root: str) -> DataFrame:
    """The 31-column typed datamart."""
    return DM.wide_columns(datamart(spark, root))


def apply_fallbacks(spark: SparkSession, root: str) -> DataFrame:
    """Guarantee number, amount and end date after their fallbacks."""
    return DM.apply_fallbacks(datamart(spark, root))


def extract_currency(spark: SparkSession, root: str) -> DataFrame:
    """Currency symbol, code and RUB flag of each datamart row."""
    return DM.extract_currency(datamart(spark, root))


def record_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct record ids of the collection history."""
    (g,) = _tables(spark, root, "guarantees")
    return g.select("id").distinct().select(F.col("id"))


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the consolidation queries return; the tests compare each query with it.

LATEST_KEYS_SQL = "SELECT id, max(run_id) AS run_id FROM guarantees GROUP BY id"
STORE_INDEX_SQL = (
    "SELECT nullif(regexp_extract(path, 'attachments/(.*)$', 1), '') AS rel, arg_min(length, path) AS size "
    "FROM attachment_blobs WHERE length > 0 GROUP BY 1 HAVING rel IS NOT NULL"
)
LATEST_FILES_SQL = (
    f"SELECT DISTINCT f.* FROM guarantee_files f JOIN ({LATEST_KEYS_SQL}) k ON f.id = k.id AND f.run_id = k.run_id"
)
FILE_STATS_SQL = f"""
SELECT lf.*, st.rel IS NOT NULL AS file_exists, st.size AS size_bytes
FROM ({LATEST_FILES_SQL}) lf
LEFT JOIN ({STORE_INDEX_SQL}) st
  ON st.rel = nullif(regexp_extract(CASE WHEN lf.stored_path <> '' THEN lf.stored_path END, 'attachments/(.*)$', 1), '')
"""

LATEST_PER_ID_SQL = """
SELECT id, run_id, status FROM (
  SELECT id, run_id, status, row_number() OVER (
    PARTITION BY id ORDER BY run_id DESC, fetched_at DESC, status ASC NULLS LAST, error ASC NULLS LAST) AS rn
  FROM guarantees)
WHERE rn = 1
"""

ALIGN_TO_LATEST_SQL = f"""
SELECT a.run_id, a.id, a.section, a.field_name, a.field_value, a.document_index, a.ordinal
FROM attributes a JOIN ({LATEST_KEYS_SQL}) k ON a.id = k.id AND a.run_id = k.run_id
"""

ATTACH_FILE_STATS_SQL = f"SELECT run_id, id, file_index, stored_path, file_exists, size_bytes FROM ({FILE_STATS_SQL})"

MISSING_FILES_SQL = (
    f"SELECT run_id, id, file_index, stored_path, download_status FROM ({FILE_STATS_SQL}) WHERE NOT file_exists"
)

DUPLICATE_FILES_SQL = f"""
WITH h AS (SELECT * FROM ({LATEST_FILES_SQL}) WHERE sha256 IS NOT NULL AND sha256 <> ''),
c AS (SELECT sha256, count(*) AS copies FROM h GROUP BY sha256 HAVING count(*) > 1)
SELECT h.sha256, h.id, h.file_index, h.stored_path, c.copies FROM h JOIN c ON h.sha256 = c.sha256
"""

STORE_HASH_SQL = (
    "SELECT nullif(regexp_extract(path, 'attachments/(.*)$', 1), '') AS rel, arg_min(sha256(content), path) AS h "
    "FROM attachment_blobs WHERE length > 0 GROUP BY 1 HAVING rel IS NOT NULL"
)
EFFECTIVE_HASH_SQL = f"""
SELECT s.*, CASE WHEN s.sha256 IS NULL OR s.sha256 = '' THEN sh.h ELSE s.sha256 END AS eff
FROM ({FILE_STATS_SQL}) s
LEFT JOIN ({STORE_HASH_SQL}) sh ON sh.rel = nullif(regexp_extract(s.stored_path, 'attachments/(.*)$', 1), '')
WHERE s.file_exists
"""

UNIQUE_CONTENT_SQL = f"SELECT count(*) AS existing, count(DISTINCT eff) AS distinct_hashes FROM ({EFFECTIVE_HASH_SQL})"

STORAGE_TOTALS_SQL = f"""
SELECT CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS total_bytes,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE download_status = 'DOWNLOADED'), 0) AS BIGINT) AS downloaded_bytes,
       count(*) FILTER (WHERE size_bytes > 0) AS nonzero_files
FROM ({FILE_STATS_SQL})
"""

ATTACHMENT_AUDIT_SQL = f"""
WITH s AS ({FILE_STATS_SQL}), e AS ({EFFECTIVE_HASH_SQL}),
hc AS (SELECT eff, count(*) AS n FROM e WHERE eff IS NOT NULL AND eff <> '' GROUP BY eff)
SELECT 'files' AS metric, CAST(count(*) AS BIGINT) AS value FROM s
UNION ALL SELECT 'existing', count(*) FILTER (WHERE file_exists) FROM s
UNION ALL SELECT 'missing', count(*) FILTER (WHERE NOT file_exists) FROM s
UNION ALL SELECT 'total_bytes', CAST(coalesce(sum(size_bytes) FILTER (WHERE file_exists), 0) AS BIGINT) FROM s
UNION ALL SELECT 'downloaded_bytes',
  CAST(coalesce(sum(size_bytes) FILTER (WHERE file_exists AND download_status = 'DOWNLOADED'), 0) AS BIGINT) FROM s
UNION ALL SELECT 'nonzero_files', count(*) FILTER (WHERE file_exists AND size_bytes > 0) FROM s
UNION ALL SELECT 'distinct_hashes', count(*) FROM hc
UNION ALL SELECT 'duplicate_rows', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM hc
"""

ATTACHMENT_CENSUS_SQL = r"""
WITH f AS (
  SELECT coalesce(lower(nullif(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '\.([^.]+)$', 1), '')), '(no_ext)')
           AS extension, sha256(content) AS h
  FROM attachment_blobs WHERE length > 0)
SELECT extension, count(*) AS files, count(DISTINCT h) AS distinct_contents FROM f GROUP BY extension
UNION ALL SELECT '*', count(*), count(DISTINCT h) FROM f
"""

SCAN_ATTACHMENTS_SQL = r"""
SELECT path, nullif(regexp_extract(path, 'attachments/(.*)$', 1), '') AS rel_path,
  CASE WHEN regexp_matches(regexp_extract(nullif(regexp_extract(path, 'attachments/(.*)$', 1), ''), '^([^/]*)/', 1), '^\d+$')
       THEN TRY_CAST(regexp_extract(nullif(regexp_extract(path, 'attachments/(.*)$', 1), ''), '^([^/]*)/', 1) AS BIGINT)
  END AS id,
  regexp_extract(path, '([^/]*)$', 1) AS file_name, length
FROM attachment_blobs WHERE length > 0 AND NOT regexp_matches(path, '/[_.]')
"""

FINGERPRINT_FILES_SQL = "SELECT path, sha256(content) AS sha256 FROM attachment_blobs WHERE length > 0"

PACK_STORE_SQL = """
SELECT sha256(content) AS content_sha256, any_value(octet_length(content)) AS size_bytes, count(*) AS files, min(path) AS first_path
FROM attachment_blobs WHERE octet_length(content) > 0 GROUP BY 1
"""

LATEST_ATTRIBUTES_SQL = (
    f"SELECT a.* FROM attributes a JOIN ({LATEST_KEYS_SQL}) k ON a.id = k.id AND a.run_id = k.run_id"
)
PIVOT_DOCUMENT_META_SQL = f"""
SELECT id, document_index,
  arg_min(field_value, ordinal) FILTER (WHERE field_name = 'Размещено' AND field_value <> '') AS published,
  arg_min(field_value, ordinal) FILTER (WHERE field_name = 'Редакция' AND field_value <> '') AS redaction,
  arg_min(field_value, ordinal) FILTER (WHERE field_name = 'Номер банковской гарантии' AND field_value <> '') AS number
FROM ({LATEST_ATTRIBUTES_SQL})
WHERE section = 'Документы: Информация о банковской гарантии' AND document_index IS NOT NULL
GROUP BY id, document_index
"""

CURRENT_DOCUMENTS_SQL = (
    f"SELECT id, document_index FROM ({PIVOT_DOCUMENT_META_SQL}) WHERE contains(redaction, 'Действующая')"
)

CHOOSE_FILE_SQL = f"""
WITH cand AS (
  SELECT s.*, cd.id IS NOT NULL AS is_cur, (s.sha256 IS NOT NULL AND s.sha256 <> '') AS has_hash
  FROM ({FILE_STATS_SQL}) s
  LEFT JOIN ({CURRENT_DOCUMENTS_SQL}) cd ON cd.id = s.id AND cd.document_index = s.document_index
  WHERE s.file_exists),
g AS (SELECT id, bool_or(is_cur) AS any_cur FROM cand GROUP BY id),
s1 AS (SELECT cand.* FROM cand JOIN g ON cand.id = g.id WHERE NOT g.any_cur OR cand.is_cur),
h AS (SELECT id, count(DISTINCT sha256) FILTER (WHERE has_hash) AS nh FROM s1 GROUP BY id),
s2 AS (SELECT s1.* FROM s1 JOIN h ON s1.id = h.id WHERE h.nh <> 1 OR s1.has_hash),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY size_bytes, file_index, run_id, document_index,
        stored_filename, stored_path, sha256) AS rn FROM s2)
SELECT id, file_index, document_index, stored_filename, stored_path, sha256 FROM r WHERE rn = 1
"""

RESTRICT_TO_SELECTED_SQL = f"""
SELECT l.id, l.run_id, l.status FROM ({LATEST_PER_ID_SQL}) l WHERE l.id IN (SELECT id FROM ({CHOOSE_FILE_SQL}))
"""

PICK_ATTRIBUTES_SQL = f"""
SELECT id, field_name AS label, field_value AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ordinal, field_value) AS rn
  FROM ({LATEST_ATTRIBUTES_SQL}) WHERE section = 'Информация о банке-гаранте' AND field_name = 'ИНН')
WHERE rn = 1
"""

PICK_BY_PREFIX_SQL = f"""
SELECT id, field_name AS label, field_value AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ordinal, field_name, field_value) AS rn
  FROM ({LATEST_ATTRIBUTES_SQL})
  WHERE section = 'Сроки и сумма (нижний блок)' AND starts_with(field_name, 'Денежная сумма,'))
WHERE rn = 1
"""


def _collapse_sql(x: str) -> str:
    """SQL text of the white-space collapse of expression `x`."""
    return f"trim(regexp_replace({x}, '[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}\\x{{1C}}-\\x{{1F}}]+', ' ', 'g'))"


def _norm_sql(x: str) -> str:
    """The same with 'nan' as null."""
    return f"nullif({_collapse_sql(x)}, 'nan')"


def _date_sql(x: str, as_timestamp: bool = False) -> str:
    """SQL text of the day-first-or-ISO parse of expression `x`."""
    d = f"trim(regexp_replace({_norm_sql(x)}, '\\(.*?\\)', '', 'g'))"
    ts = (
        f"CASE WHEN regexp_full_match({d}, '\\d{{1,2}}\\.\\d{{1,2}}\\.\\d{{4}}( \\d{{1,2}}:\\d{{2}}(:\\d{{2}})?)?') "
        f"THEN try_strptime({d}, ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y %H:%M', '%d.%m.%Y']) "
        f"WHEN regexp_full_match({d}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({d}, '%Y-%m-%d') END"
    )
    return f"timezone('Europe/Moscow', {ts})" if as_timestamp else f"CAST({ts} AS DATE)"


def _amount_sql(x: str) -> str:
    n = _norm_sql(x)
    return f"TRY_CAST(replace(replace(regexp_extract({n}, '-?\\d[\\d ]*(?:[.,]\\d+)*', 0), ' ', ''), ',', '.') AS DOUBLE)"


def _pick_sql(name: str, section: str, labels: list[str]) -> str:
    prio = " ".join(f"WHEN '{lbl}' THEN {i}" for i, lbl in enumerate(labels, start=1))
    names = ", ".join(f"'{lbl}'" for lbl in labels)
    return (f"min({{'p': CASE field_name {prio} END, 'o': ordinal, 'v': v}}) "
            f"FILTER (WHERE section = '{section}' AND field_name IN ({names})).v AS {name}")


# Latest attributes with blank values as null, revision metadata, and each record's chosen file with
# the metadata of its revision: the common steps of the datamart and of the chosen files' metadata.
CHOSEN_WITH_META_CTES = f"""
WITH k AS ({LATEST_KEYS_SQL}),
la AS (
  SELECT a.*, CASE WHEN trim(regexp_replace(a.field_value, '[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}\\x{{1C}}-\\x{{1F}}]+', ' ', 'g')) = ''
                   THEN NULL ELSE a.field_value END AS v
  FROM attributes a JOIN k ON a.id = k.id AND a.run_id = k.run_id),
meta AS (
  SELECT id, document_index,
    min({{'o': ordinal, 'v': v}}) FILTER (WHERE field_name = 'Размещено' AND v <> '').v AS published,
    min({{'o': ordinal, 'v': v}}) FILTER (WHERE field_name = 'Редакция' AND v <> '').v AS redaction,
    min({{'o': ordinal, 'v': v}}) FILTER (WHERE field_name = 'Номер банковской гарантии' AND v <> '').v AS number
  FROM la WHERE section = 'Документы: Информация о банковской гарантии' AND document_index IS NOT NULL
  GROUP BY id, document_index),
fields AS (
  SELECT id,
    {", ".join(_pick_sql(n, s, ls) for n, (s, ls) in config.FIELD_MAP.items())},
    min({{'o': ordinal, 'l': field_name, 'v': v}})
      FILTER (WHERE section = 'Сроки и сумма (нижний блок)' AND starts_with(field_name, 'Денежная сумма,')) AS lower_pick
  FROM la WHERE document_index IS NULL GROUP BY id),
cand AS (
  SELECT s.*, coalesce(contains(m.redaction, 'Действующая'), false) AS is_cur,
         (s.sha256 IS NOT NULL AND s.sha256 <> '') AS has_hash, m.published, m.redaction, m.number
  FROM ({FILE_STATS_SQL}) s
  LEFT JOIN meta m ON m.id = s.id AND m.document_index = s.document_index
  WHERE s.file_exists),
g AS (SELECT id, bool_or(is_cur) AS any_cur FROM cand GROUP BY id),
s1 AS (SELECT cand.* FROM cand JOIN g ON cand.id = g.id WHERE NOT g.any_cur OR cand.is_cur),
h AS (SELECT id, count(DISTINCT sha256) FILTER (WHERE has_hash) AS nh FROM s1 GROUP BY id),
s2 AS (SELECT s1.* FROM s1 JOIN h ON s1.id = h.id WHERE h.nh <> 1 OR s1.has_hash),
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY size_bytes, file_index, run_id, document_index,
      stored_filename, stored_path, sha256) AS rn FROM s2)
  WHERE rn = 1)"""

PICKED_CTES = CHOSEN_WITH_META_CTES + """,
raw AS (
  SELECT c.id, c.run_id, c.stored_filename, c.stored_path, c.sha256, c.size_bytes, c.published, c.redaction,
    c.number, f.*
    EXCLUDE (id), f.lower_pick.v AS sum_lower, f.lower_pick.l AS currency_label
  FROM chosen c LEFT JOIN fields f ON f.id = c.id)
"""

DATAMART_SQL = PICKED_CTES + f"""
SELECT id, run_id, bank_inn, {_norm_sql("bank_name")} AS bank_name, pcpl_inn, {_norm_sql("pcpl_name")} AS pcpl_name,
  nullif(regexp_replace({_norm_sql("pcpl_region")}, '\\s*\\([^)]*\\)\\s*$', ''), '') AS pcpl_region,
  nullif(regexp_replace({_norm_sql("pcpl_city")}, '\\s*\\([^)]*\\)\\s*$', ''), '') AS pcpl_city,
  pcpl_type, bene_inn, {_norm_sql("bene_name")} AS bene_name,
  nullif(regexp_replace({_norm_sql("bene_region")}, '\\s*\\([^)]*\\)\\s*$', ''), '') AS bene_region,
  nullif(regexp_replace({_norm_sql("bene_city")}, '\\s*\\([^)]*\\)\\s*$', ''), '') AS bene_city,
  nullif(regexp_replace({_norm_sql("bene_type")}, '^(.*?)\\s*\\([^)]*?\\(?([^()]*)\\)\\s*$', '\\1 (\\2)'), '') AS bene_type,
  {_date_sql("issue_date")} AS issue_date, {_date_sql("start_date")} AS start_date,
  coalesce({_date_sql("end_date")}, {_date_sql("end_date_fallback")}) AS end_date,
  sum_summary, sum_lower, {_norm_sql("currency_label")} AS currency_from_label, ikz, coverage_type,
  coalesce(guarantee_number, number) AS guarantee_number, {_date_sql("published", True)} AS published_time,
  redaction AS redaction_type, stored_filename, stored_path, sha256,
  nullif(regexp_extract({_norm_sql("sum_summary")}, '([A-Za-zА-Яа-я₽$€]+)$', 1), '') AS currency_symbol,
  nullif(regexp_extract({_norm_sql("sum_lower")}, 'ОКВ\\s*(\\d+)', 1), '') AS currency_from_value,
  coalesce({_amount_sql("sum_summary")}, {_amount_sql("sum_lower")}) AS sum, size_bytes AS _size_bytes
FROM raw
"""

SOURCE_CONFLICTS_SQL = PICKED_CTES + "UNION ALL".join(f"""
SELECT id, '{field}' AS field, {_collapse_sql(first)} AS first_value, {_collapse_sql(second)} AS second_value FROM raw
WHERE {_collapse_sql(first)} <> '' AND {_collapse_sql(second)} <> '' AND {read(first)} <> {read(second)}
""" for field, first, second, read in (
    ("guarantee_number", "guarantee_number", "number", _collapse_sql), ("sum", "sum_summary", "sum_lower", _amount_sql),
    ("end_date", "end_date", "end_date_fallback", _date_sql)))

BUILD_WIDE_TABLE_SQL = f"SELECT * EXCLUDE (_size_bytes) FROM ({DATAMART_SQL})"

APPLY_FALLBACKS_SQL = f"SELECT id, guarantee_number, sum, end_date FROM ({DATAMART_SQL})"

EXTRACT_CURRENCY_SQL = f"""
SELECT id, currency_symbol, currency_from_value,
  CASE WHEN TRY_CAST(currency_from_value AS BIGINT) = 643 THEN 'RUB' END AS currency
FROM ({DATAMART_SQL})
"""

SELECTED_DOCUMENT_META_SQL = CHOSEN_WITH_META_CTES + f"""
SELECT id, {_date_sql("published", True)} AS published_time, redaction AS redaction_type, number AS guarantee_number
FROM chosen
"""
