"""Collection jobs over a data root: run history, worklists, page extraction and run ingest.

Each job takes a session and the folder holding the tables
(`{root}/{name}.parquet`). Jobs that write (ingest, archive, exports) put
their output in a fresh folder under the session's shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bgmart import config
from bgmart.functions import text as TX
from bgmart.functions import values as V
from bgmart.operators import downloads as DL
from bgmart.operators import extraction as X
from bgmart.operators import history as H
from bgmart.operators import snapshot as SN
from bgmart.session import scratch_dir
from bgmart.sources import pages as PG
from bgmart.sources import sinks as SK
from bgmart.sources import store as ST
from bgmart.sources.runs import RunWriter
from bgmart.sources.tables import read_all_runs as _read_all_runs
from bgmart.sources.tables import read_run as _read_run
from bgmart.sources.tables import read_table, table_path


def read_all_runs(spark: SparkSession, root: str) -> DataFrame:
    """The whole guarantees history, unioned by column name."""
    return _read_all_runs(spark, table_path(root, "guarantees"))


def read_run(spark: SparkSession, root: str) -> DataFrame:
    """Guarantees rows of the highest run present."""
    return _read_run(read_table(spark, root, "guarantees"))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Records per status and file rows of every run."""
    return DL.run_summary(read_table(spark, root, "guarantees"), read_table(spark, root, "guarantee_files"))


def roll_up_failures(spark: SparkSession, root: str) -> DataFrame:
    """Guarantees rows after their attachment failures are applied."""
    rolled = DL.roll_up_failures(read_table(spark, root, "guarantees"), read_table(spark, root, "guarantee_files"))
    return rolled.select("run_id", "id", "status", "warnings")


def retry_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Records to collect again with their trailing failure count."""
    return H.retry_candidates(read_table(spark, root, "guarantees"), 3)


def _id_span(guarantees: DataFrame) -> tuple[int, int]:
    lo, hi = guarantees.agg(F.min("id"), F.max("id")).first()
    return (int(lo), int(hi)) if lo is not None else (1, 0)


def pending_ids(spark: SparkSession, root: str) -> DataFrame:
    """Unprocessed ids of the span of known ids, plus the retry ids."""
    g = read_table(spark, root, "guarantees")
    start, end = _id_span(g)
    return H.pending_ids(spark, g, start, end, force=False, retries=H.retry_candidates(g, 3))


def build_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Worklist over the span of known ids, capped at 1,000, with retry ids first."""
    g = read_table(spark, root, "guarantees")
    start, end = _id_span(g)
    return H.build_worklist(spark, H.retry_candidates(g, 3), 1000, start, end)


def recollect_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Next collection worklist: retries, then the lowest 1,000 unprocessed ids of the known span."""
    g = read_table(spark, root, "guarantees")
    start, end = _id_span(g)
    return H.recollect_worklist(spark, g, start, end, 1000, 3)


def field_catalogue(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Sorted labels seen per section, kept as a catalogue that each run is merged into.

    The catalogue of every run before the newest is written first; the
    newest run's labels are then merged into it and the result is written
    under the newest run_id, as an ingest does after writing a run. The
    returned catalogue covers all runs. It is written at `path` (default: a
    fresh folder of the shared checkpoint root).
    """
    a = read_table(spark, root, "attributes")
    newest = a.agg(F.max("run_id")).first()[0]
    path = path or f"{scratch_dir(spark, 'catalogue')}/field_catalogue"
    if newest is None:
        return refresh_catalogue(spark, a, path, 0).drop("run_id")
    earlier = a.filter(F.col("run_id") < newest)
    if not earlier.isEmpty():
        refresh_catalogue(spark, earlier, path, int(newest) - 1)
    return refresh_catalogue(spark, a.filter(F.col("run_id") == newest), path, int(newest)).drop("run_id")


def lookup_records(spark: SparkSession, root: str) -> DataFrame:
    """Revision history (document section rows) of the lowest and highest record ids."""
    a = read_table(spark, root, "attributes")
    lo, hi = a.agg(F.min("id"), F.max("id")).first()
    ids = [x for x in (lo, hi) if x is not None]
    return H.lookup_records(a, ids, config.SECTION_DOCS)


def record_urls(spark: SparkSession, root: str) -> DataFrame:
    """The two card URLs of every record."""
    return H.record_urls(read_table(spark, root, "guarantees"))


def warnings_json(spark: SparkSession, root: str) -> DataFrame:
    """Warnings of every guarantees row as JSON array text."""
    return H.warnings_as_json(read_table(spark, root, "guarantees"))


def _attr_values(spark: SparkSession, root: str, cond=None) -> DataFrame:
    a = read_table(spark, root, "attributes")
    return a if cond is None else a.filter(cond)


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Every field value with white space collapsed and 'nan' as null."""
    return _attr_values(spark, root).select("run_id", "id", "ordinal", TX.normalize_text("field_value").alias("value"))


def normalize_label(spark: SparkSession, root: str) -> DataFrame:
    """Every field label with white space collapsed and trailing colons removed."""
    return _attr_values(spark, root).select("run_id", "id", "ordinal", TX.normalize_label("field_name").alias("label"))


def strip_trailing_code(spark: SparkSession, root: str) -> DataFrame:
    """Region and city values without their final '(code)'."""
    rows = _attr_values(spark, root, F.col("field_name").isin(config.LABEL_REGION, config.LABEL_CITY))
    return rows.select("run_id", "id", "ordinal", TX.strip_trailing_code("field_value").alias("value"))


def normalize_legal_form(spark: SparkSession, root: str) -> DataFrame:
    """Legal form values respaced as 'name (code)'."""
    rows = _attr_values(spark, root, F.col("field_name") == config.LABEL_LEGAL_FORM)
    return rows.select("run_id", "id", "ordinal", TX.normalize_legal_form("field_value").alias("value"))


def parse_amount(spark: SparkSession, root: str) -> DataFrame:
    """Summary and table amounts parsed to numbers (first-number mode)."""
    cond = (F.col("field_name") == config.LABEL_SUMMARY_AMOUNT) | F.col("field_name").startswith(config.AMOUNT_PREFIX)
    return _attr_values(spark, root, cond).select("run_id", "id", "ordinal", V.parse_amount("field_value").alias("value"))


DATE_LABELS = [config.LABEL_ISSUE, config.LABEL_START, config.LABEL_END, config.LABEL_END_SUMMARY]


def parse_date(spark: SparkSession, root: str) -> DataFrame:
    """Issue, start and end dates parsed day-first."""
    rows = _attr_values(spark, root, F.col("field_name").isin(DATE_LABELS))
    return rows.select("run_id", "id", "ordinal", V.parse_date("field_value").alias("value"))


def parse_local_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Publication times of document revisions read as Moscow time, in UTC."""
    cond = (F.col("section") == config.SECTION_DOCS) & (F.col("field_name") == config.LABEL_PUBLISHED)
    return _attr_values(spark, root, cond).select("run_id", "id", "ordinal", V.parse_local_timestamp("field_value").alias("value"))


def file_extension(spark: SparkSession, root: str) -> DataFrame:
    """Extension of every manifest file name in the four styles."""
    f = read_table(spark, root, "guarantee_files")
    return f.select("run_id", "id", "file_index",
                    *[TX.file_extension("stored_filename", s).alias(s) for s in ("suffix", "dotted", "alnum", "census")])


def mime_type(spark: SparkSession, root: str) -> DataFrame:
    """MIME type of every manifest file from its name."""
    f = read_table(spark, root, "guarantee_files")
    return f.select("run_id", "id", "file_index", TX.mime_type("stored_filename").alias("mime_type"))


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    """Landed pages, one row per fetch and page kind, with validity."""
    return PG.read_pages(read_table(spark, root, "landing_pages"))


def flag_missing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Soft-404 flag of every landed page."""
    return PG.flag_missing_pages(read_table(spark, root, "landing_pages"))


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return X.parse_landed(read_table(spark, root, "landing_pages"))


def extract_summary_fields(spark: SparkSession, root: str) -> DataFrame:
    """Top-summary fields of landed general pages."""
    return X.extract_summary_fields(_parsed(spark, root))


def extract_section_fields(spark: SparkSession, root: str) -> DataFrame:
    """Allow-listed section fields of landed general pages."""
    return X.extract_section_fields(_parsed(spark, root))


def extract_table_fields(spark: SparkSession, root: str) -> DataFrame:
    """Dates-and-amount table fields of landed general pages."""
    return X.extract_table_fields(_parsed(spark, root))


def extract_document_fields(spark: SparkSession, root: str) -> DataFrame:
    """Document revision fields of landed document pages."""
    return X.extract_document_fields(_parsed(spark, root))


def extract_attachment_links(spark: SparkSession, root: str) -> DataFrame:
    """Attachment links of landed document pages."""
    return X.extract_attachment_links(_parsed(spark, root))


def extraction_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Parser warnings of every OK fetch."""
    return X.extraction_warnings(_parsed(spark, root))


def _new_run(spark: SparkSession, root: str) -> int:
    g = read_table(spark, root, "guarantees")
    top = g.agg(F.max("run_id")).first()[0]
    return 1 if top is None else int(top) + 1


def build_guarantees(spark: SparkSession, root: str) -> DataFrame:
    """Guarantees rows of the next run from the landed pages, before attachment failures."""
    return X.build_guarantees(X.latest_fetch(_parsed(spark, root)), _new_run(spark, root))


def build_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Attribute rows of the next run from the landed pages."""
    return X.build_attributes(X.latest_fetch(_parsed(spark, root)), _new_run(spark, root))


def build_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """File manifest of the next run before any bytes are seen."""
    return X.build_file_manifest(X.latest_fetch(_parsed(spark, root)), _new_run(spark, root))


def classify_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Download status of every landed fetcher response."""
    return DL.classify_downloads(
        read_table(spark, root, "download_responses"),
        read_table(spark, root, "guarantee_files"),
        ST.store_index(read_table(spark, root, "attachment_blobs")),
    )


def ingest(spark: SparkSession, landing: DataFrame, responses: DataFrame, blobs: DataFrame, out_root: str,
           run_id: int, archive_path: str | None = None, force: bool = False, first_n: int = 10) -> DataFrame:
    """Turns landed pages and download responses into one collection run under `out_root`.

    The parse pass is written once to the checkpoint folder and read back, so the outputs share it without
    re-parsing. Attributes, files, guarantees and a log of the fetches become visible together when all are written: a job that
    stops earlier shows nothing of the run, and a replay of the run replaces all of them. Then raw pages of the
    lowest `first_n` ids and of every non-OK id go to the archive, and the field catalogue is refreshed. Returns the
    written guarantees of the run.
    """
    work = scratch_dir(spark, "parsed")
    X.parse_landed(landing).write.mode("overwrite").parquet(work)
    latest = X.latest_fetch(spark.read.parquet(work))
    run = RunWriter(spark, out_root, run_id)
    attributes = run.write("attributes", X.build_attributes(latest, run_id))
    files = run.write("guarantee_files", DL.finalize_downloads(X.build_file_manifest(latest, run_id), responses, blobs, force))
    written = run.write("guarantees", DL.roll_up_failures(X.build_guarantees(latest, run_id), files))
    run.write("fetch_log", landing.select("fetch_id", "id"))
    run.commit()
    if archive_path:
        pages = PG.read_pages(landing).filter(F.col("html").isNotNull() & (F.col("html") != "")).join(
            landing.select("fetch_id", "fetched_at"), "fetch_id")
        SK.archive_pages(spark, pages, written.select("id", "status"), archive_path, first_n, landed=landing)
    refresh_catalogue(spark, attributes, f"{out_root.rstrip('/')}/field_catalogue", run_id)
    return written


def refresh_catalogue(spark: SparkSession, attributes: DataFrame, path: str, run_id: int) -> DataFrame:
    """Merges a run's labels into the newest earlier catalogue, writes it as JSON under run_id and returns it."""
    from bgmart.sources.tables import path_exists

    previous = None
    if path_exists(spark, path):
        stored = spark.read.schema("section string, fields array<string>, run_id long").json(path)
        previous = stored.filter(F.col("run_id") == stored.filter(F.col("run_id") < run_id).select(F.max("run_id")).scalar())
    merged = H.field_catalogue(attributes, previous).withColumn("run_id", F.lit(run_id).cast("long"))
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").json(path)
    written = spark.read.schema("section string, fields array<string>, run_id long").json(path)
    return written.filter(F.col("run_id") == run_id).select("section", "fields", "run_id")


def ingest_landed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Ingests the landed pages of a data root as its next run, written under the checkpoint folder."""
    out_root = scratch_dir(spark, "collection")
    return ingest(
        spark,
        read_table(spark, root, "landing_pages"),
        read_table(spark, root, "download_responses"),
        read_table(spark, root, "attachment_blobs"),
        out_root,
        _new_run(spark, root),
        archive_path=f"{out_root}/archive",
    )


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Raw pages of the lowest ten landed ids and of every id whose newest status is not OK."""
    landing = read_table(spark, root, "landing_pages")
    pages = PG.read_pages(landing).filter(F.col("html").isNotNull() & (F.col("html") != "")).join(
        landing.select("fetch_id", "fetched_at"), "fetch_id")
    newest = SN.latest_per_id(read_table(spark, root, "guarantees")).select("id", "status")
    return SK.archive_pages(spark, pages, newest, scratch_dir(spark, "archive"), first_n=10, landed=landing)


def export_table(spark: SparkSession, root: str) -> DataFrame:
    """Exports the snapshot tables, the datamart and the dataset; returns what each file holds.

    The datamart is computed once, into its materialised feature table, and
    both its exports and the dataset read that copy.
    """
    from bgmart import schemas
    from bgmart.operators import curation as CU
    from bgmart.plans.analysis import features

    g, a, f, b = (read_table(spark, root, n) for n in ("guarantees", "attributes", "guarantee_files", "attachment_blobs"))
    latest, attrs, file_rows = SN.snapshot_tables(g, a, f, ST.store_index(b))
    feats = features(spark, root)
    out = scratch_dir(spark, "exports")
    targets = {
        "guarantees_latest": (latest, ("csv",)),
        "attributes_latest": (attrs, ("csv",)),
        "files_latest": (file_rows.filter("file_exists"), ("csv",)),
        "wide_analytical_latest": (feats.select(*[c for c, _ in schemas.WIDE_COLUMNS]), ("csv", "parquet")),
        "dataset": (CU.build_dataset(feats, drop_outliers=True), ("csv",)),
    }
    reports = []
    for name, (df, formats) in targets.items():
        for fmt, path in SK.export_table(df, f"{out}/{name}", formats).items():
            reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv \
                if fmt == "csv" else spark.read.parquet
            reports.append(reader(path).agg(F.count("*").alias("rows")).select(
                F.lit(name).alias("table_name"), F.lit(fmt).alias("format"), "rows"))
    result = reports[0]
    for r in reports[1:]:
        result = result.unionByName(r)
    return result


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the collection queries return; the tests compare each query with it.

WHITESPACE_CLASS_SQL = r"[\s\x{0B}\x{85}\p{Z}\x{1C}-\x{1F}]+"
NORMALIZED_VALUE_SQL = f"nullif(trim(regexp_replace(field_value, '{WHITESPACE_CLASS_SQL}', ' ', 'g')), 'nan')"

READ_RUN_SQL = "SELECT * FROM guarantees WHERE run_id = (SELECT max(run_id) FROM guarantees)"

RUN_SUMMARY_SQL = """
WITH f AS (SELECT run_id, count(*) AS files FROM (SELECT DISTINCT * FROM guarantee_files) GROUP BY run_id)
SELECT g.run_id,
  count(DISTINCT id) FILTER (WHERE status = 'OK') AS ok,
  count(DISTINCT id) FILTER (WHERE status = 'PARTIAL') AS partial,
  count(DISTINCT id) FILTER (WHERE status = 'ERROR') AS error,
  count(DISTINCT id) FILTER (WHERE status = 'TIMEOUT') AS timeout,
  count(DISTINCT id) FILTER (WHERE status = 'MISSING') AS missing,
  coalesce(any_value(f.files), 0) AS files
FROM guarantees g LEFT JOIN f ON f.run_id = g.run_id
GROUP BY g.run_id
"""

RETRY_CANDIDATES_SQL = """
WITH pr AS (
  SELECT id, run_id, status FROM (
    SELECT id, run_id, status, row_number() OVER (PARTITION BY id, run_id ORDER BY fetched_at DESC, status DESC) AS rn
    FROM guarantees) WHERE rn = 1),
lr AS (SELECT id, max(run_id) FILTER (WHERE status IN ('OK', 'MISSING')) AS last_reset FROM pr GROUP BY id),
s AS (
  SELECT pr.id, count(*) AS streak FROM pr JOIN lr ON pr.id = lr.id
  WHERE pr.status IN ('ERROR', 'PARTIAL', 'TIMEOUT') AND pr.run_id > coalesce(lr.last_reset, -1)
  GROUP BY pr.id)
SELECT id, CAST(streak % 3 AS INTEGER) AS attempts FROM s WHERE streak % 3 > 0
"""

ID_RANGE_SQL = (
    "SELECT r.range AS id FROM (SELECT min(id) AS lo, max(id) AS hi FROM guarantees) b, range(b.lo, b.hi + 1) r"
)

PENDING_IDS_SQL = f"""
SELECT id FROM ({ID_RANGE_SQL}) WHERE id NOT IN (SELECT id FROM guarantees)
UNION SELECT id FROM ({RETRY_CANDIDATES_SQL})
"""

BUILD_WORKLIST_SQL = f"""
WITH rt AS (SELECT id FROM ({RETRY_CANDIDATES_SQL})),
base AS (SELECT id FROM ({ID_RANGE_SQL}) WHERE id NOT IN (SELECT id FROM rt) ORDER BY id LIMIT 1000)
SELECT id, true AS is_retry, CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position FROM rt
UNION ALL
SELECT id, false, CAST(row_number() OVER (ORDER BY id) + (SELECT count(*) FROM rt) AS INTEGER) FROM base
"""

RECOLLECT_WORKLIST_SQL = f"""
WITH rt AS (SELECT id FROM ({RETRY_CANDIDATES_SQL})),
fresh AS (
  SELECT id FROM ({ID_RANGE_SQL})
  WHERE id NOT IN (SELECT id FROM rt) AND id NOT IN (SELECT id FROM guarantees) ORDER BY id LIMIT 1000)
SELECT id, true AS is_retry, CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position FROM rt
UNION ALL
SELECT id, false, CAST(row_number() OVER (ORDER BY id) + (SELECT count(*) FROM rt) AS INTEGER) FROM fresh
"""

FIELD_CATALOGUE_SQL = f"""
SELECT section, list_sort(list(DISTINCT field_name)) AS fields FROM attributes
WHERE trim(regexp_replace(section, '{WHITESPACE_CLASS_SQL}', ' ', 'g')) <> ''
  AND trim(regexp_replace(field_name, '{WHITESPACE_CLASS_SQL}', ' ', 'g')) <> ''
GROUP BY section
"""

LOOKUP_RECORDS_SQL = """
SELECT * FROM attributes
WHERE id IN ((SELECT min(id) FROM attributes), (SELECT max(id) FROM attributes))
  AND section = 'Документы: Информация о банковской гарантии'
"""

RECORD_URLS_SQL = """
SELECT id, 'https://registry.example.org/bg/card/general?recordId=' || id AS general_url,
       'https://registry.example.org/bg/card/documents?recordId=' || id AS documents_url
FROM (SELECT DISTINCT id FROM guarantees)
"""

NORMALIZE_TEXT_SQL = f"SELECT run_id, id, ordinal, {NORMALIZED_VALUE_SQL} AS value FROM attributes"

NORMALIZE_LABEL_SQL = f"""
SELECT run_id, id, ordinal,
  trim(regexp_replace(trim(regexp_replace(field_name, '{WHITESPACE_CLASS_SQL}', ' ', 'g')), ':+$', '')) AS label
FROM attributes
"""

STRIP_TRAILING_CODE_SQL = rf"""
SELECT run_id, id, ordinal, nullif(regexp_replace({NORMALIZED_VALUE_SQL}, '\s*\([^)]*\)\s*$', ''), '') AS value
FROM attributes
WHERE field_name IN ('Наименование субъекта РФ (код)', 'Наименование населенного пункта местонахождения (код по ОКТМО)')
"""

PARSE_AMOUNT_SQL = rf"""
SELECT run_id, id, ordinal,
  TRY_CAST(replace(replace(regexp_extract({NORMALIZED_VALUE_SQL}, '-?\d[\d ]*(?:[.,]\d+)*', 0), ' ', ''), ',', '.')
           AS DOUBLE) AS value
FROM attributes
WHERE field_name = 'Размер банковской гарантии' OR starts_with(field_name, 'Денежная сумма,')
"""

PARSE_DATE_SQL = rf"""
WITH t AS (
  SELECT run_id, id, ordinal, trim(regexp_replace({NORMALIZED_VALUE_SQL}, '\(.*?\)', '', 'g')) AS v
  FROM attributes
  WHERE field_name IN ('Выдача банковской гарантии', 'Дата вступления в силу', 'Дата окончания срока действия',
                       'Окончание срока действия'))
SELECT run_id, id, ordinal,
  CASE WHEN regexp_full_match(v, '\d{{1,2}}\.\d{{1,2}}\.\d{{4}}( \d{{1,2}}:\d{{2}}(:\d{{2}})?)?')
         THEN CAST(try_strptime(v, ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y %H:%M', '%d.%m.%Y']) AS DATE)
       WHEN regexp_full_match(v, '\d{{4}}-\d{{2}}-\d{{2}}') THEN CAST(try_strptime(v, '%Y-%m-%d') AS DATE)
  END AS value
FROM t
"""

FILE_EXTENSION_SQL = r"""
SELECT run_id, id, file_index,
  coalesce(nullif(regexp_extract(stored_filename, '^.+(\.[^.]*)$', 1), ''), '') AS suffix,
  regexp_extract(stored_filename, '(\.[^.]+)$', 1) AS dotted,
  lower(nullif(regexp_extract(stored_filename, '\.([A-Za-z0-9]+)$', 1), '')) AS alnum,
  coalesce(lower(nullif(regexp_extract(stored_filename, '\.([^.]+)$', 1), '')), '(no_ext)') AS census
FROM guarantee_files
"""

CLASSIFY_DOWNLOADS_SQL = """
WITH st AS (
  SELECT DISTINCT nullif(regexp_extract(path, 'attachments/(.*)$', 1), '') AS rel FROM attachment_blobs WHERE length > 0),
ex AS (
  SELECT DISTINCT f.id, f.file_index FROM guarantee_files f
  JOIN st ON st.rel = nullif(regexp_extract(CASE WHEN f.stored_path <> '' THEN f.stored_path END, 'attachments/(.*)$', 1), ''))
SELECT r.id, r.file_index,
  CASE WHEN ex.id IS NOT NULL THEN 'SKIPPED_EXISTS'
       WHEN (contains(coalesce(r.body, ''), 'File with uid') AND contains(coalesce(r.body, ''), 'not found'))
         OR (contains(coalesce(r.body, ''), 'Файл с uid') AND contains(coalesce(r.body, ''), 'не найден'))
         THEN 'FAILED_NOT_FOUND'
       WHEN contains(coalesce(r.body, ''), 'status":"ERROR') THEN 'FAILED_ERROR_PAGE'
       WHEN r.fetch_status = 'STALLED' THEN 'FAILED_STALLED'
       WHEN r.fetch_status = 'TIMEOUT' THEN 'FAILED_TIMEOUT'
       WHEN r.content IS NULL OR octet_length(r.content) = 0 THEN 'FAILED_MISSING'
       ELSE 'DOWNLOADED' END AS download_status
FROM download_responses r LEFT JOIN ex ON ex.id = r.id AND ex.file_index = r.file_index
"""

ROLL_UP_FAILURES_SQL = """
WITH g AS (SELECT DISTINCT * FROM guarantees),
f AS (SELECT id, run_id, count(*) AS n, count(*) FILTER (WHERE starts_with(download_status, 'FAILED')) AS k
      FROM (SELECT DISTINCT * FROM guarantee_files) GROUP BY id, run_id)
SELECT g.run_id, g.id,
  CASE WHEN coalesce(f.k, 0) > 0 AND f.k = f.n THEN 'ERROR'
       WHEN coalesce(f.k, 0) > 0 AND g.status = 'OK' THEN 'PARTIAL' ELSE g.status END AS status,
  CASE WHEN coalesce(f.k, 0) > 0
       THEN list_append(coalesce(g.warnings, []::VARCHAR[]), 'Attachment failures: ' || f.k || '/' || f.n)
       ELSE g.warnings END AS warnings
FROM g LEFT JOIN f ON f.id = g.id AND f.run_id = g.run_id
"""

MIME_TYPE_SQL = "SELECT run_id, id, file_index, CASE lower(regexp_extract(stored_filename, '^.+(\\.[^.]+)$', 1))\n" + "\n".join(
    f"  WHEN '{ext}' THEN '{mime}'" for ext, mime in config.MIME_TYPES.items()
) + "\n  ELSE '' END AS mime_type\nFROM guarantee_files"

READ_ALL_RUNS_SQL = "SELECT run_id, id, status, general_url, documents_url, fetched_at, warnings, error FROM guarantees"

WARNINGS_JSON_SQL = "SELECT run_id, id, coalesce(CAST(to_json(warnings) AS VARCHAR), '[]') AS warnings_json FROM guarantees"

PARSE_LOCAL_TIMESTAMP_SQL = rf"""
WITH t AS (
  SELECT run_id, id, ordinal, trim(regexp_replace({NORMALIZED_VALUE_SQL}, '\(.*?\)', '', 'g')) AS v
  FROM attributes
  WHERE section = 'Документы: Информация о банковской гарантии' AND field_name = 'Размещено')
SELECT run_id, id, ordinal,
  timezone('Europe/Moscow',
    CASE WHEN regexp_full_match(v, '\d{{1,2}}\.\d{{1,2}}\.\d{{4}}( \d{{1,2}}:\d{{2}}(:\d{{2}})?)?')
           THEN try_strptime(v, ['%d.%m.%Y %H:%M:%S', '%d.%m.%Y %H:%M', '%d.%m.%Y'])
         WHEN regexp_full_match(v, '\d{{4}}-\d{{2}}-\d{{2}}') THEN try_strptime(v, '%Y-%m-%d')
    END) AS value
FROM t
"""

NORMALIZE_LEGAL_FORM_SQL = rf"""
WITH t AS (
  SELECT run_id, id, ordinal, {NORMALIZED_VALUE_SQL} AS v
  FROM attributes WHERE field_name = 'Организационно-правовая форма (код по ОКОПФ)')
SELECT run_id, id, ordinal,
  nullif(CASE WHEN regexp_matches(v, '\(([^()]*)\)\s*$')
              THEN trim(regexp_replace(v, '\([^()]*\)\s*$', '')) || ' (' || regexp_extract(v, '\(([^()]*)\)\s*$', 1) || ')'
              ELSE v END, '') AS value
FROM t
"""
