"""The datamart analysis jobs: features, outlier filters, profiles, distributions, samples, dataset.

The order matters and follows the analysis: the overview and profile see
the unfiltered datamart; distributions, top lists and samples see the rows
left after the range and IQR filters on duration.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bgmart import schemas
from bgmart.operators import curation as CU
from bgmart.operators import profiling as PR
from bgmart.operators import snapshot as SN
from bgmart.operators.datamart import wide_columns
from bgmart.plans.consolidate import DATAMART_SQL, datamart, known_store
from bgmart.session import materialize, scratch_dir
from bgmart.sources import sinks as SK
from bgmart.sources.tables import read_table

LOG = logging.getLogger(__name__)


def features(spark: SparkSession, root: str) -> DataFrame:
    """Datamart rows with duration, years and file size, materialised once for the steps that reuse them."""
    return materialize(CU.derive_features(datamart(spark, root)), "features")


def filtered(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows kept by the range filter and then the IQR filter."""
    return CU.outlier_filtered(features(spark, root))[0]


def derive_features(spark: SparkSession, root: str) -> DataFrame:
    """Duration, year and file-size features per datamart row."""
    return CU.derive_features(datamart(spark, root)).select(
        "id", "duration_days", "issue_year", "start_year", "end_year", "file_size_mb"
    )


def write_filter_report(spark: SparkSession, filters: list[CU.CountedFilter], out: str) -> None:
    """Writes and logs each filter's bounds and removed rows: (filter, lower, upper, removed). Its rows have been written before."""
    rows = [each.report() for each in filters]
    for name, lower, upper, removed in rows:
        LOG.info("%s filter: bounds [%s, %s], %d rows removed", name, lower, upper, removed)
    spark.createDataFrame(rows, "filter string, lower double, upper double, removed long").coalesce(1).write.mode("overwrite").parquet(out)


def _filtered_durations(spark: SparkSession, root: str, iqr: bool) -> DataFrame:
    """Rows that the filters keep, written together with what they removed."""
    rows, filters = CU.counted_filters(features(spark, root), iqr=iqr)
    kept = materialize(rows.select("id", "duration_days"), "filtered")
    write_filter_report(spark, filters, scratch_dir(spark, "filter-report"))
    return kept


def filter_range(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose duration is null or within [0, 10000] days; the rows removed are reported."""
    return _filtered_durations(spark, root, iqr=False)


def filter_iqr(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept after the range filter and the 1.5-IQR filter on duration; bounds and removals are reported."""
    return _filtered_durations(spark, root, iqr=True)


def approx_duration_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based quartiles and IQR bounds of duration after the range filter."""
    kept, _ = CU.filter_range(features(spark, root))
    return CU.approx_quartiles(kept)


def dataset(spark: SparkSession, root: str) -> DataFrame:
    """The 13-column labelled dataset as a lazy plan, nothing written."""
    return CU.build_dataset(features(spark, root), drop_outliers=True)


def build_dataset(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The 13-column labelled dataset, written as Parquet and as CSV with a header.

    The outlier filters' bounds and what they removed, counted while the rows were
    written, are reported as `filter_report`; everything goes under `out` (default: a fresh folder of
    the shared checkpoint root). The returned rows are read from the written copy.
    """
    rows, filters = CU.counted_filters(features(spark, root))
    out = out or scratch_dir(spark, "dataset")
    written = SK.write_with_csv(spark, {"dataset": CU.dataset_columns(rows)}, out)["dataset"]
    write_filter_report(spark, filters, f"{out}/filter_report")
    return written


def explain_dataset(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whether each record enters the dataset and what keeps it out.

    The dataset without outlier filters is written to `{out}/full_dataset.csv` with a header, and the number of records for
    each reason to `{out}/reasons`; `out` is by default a fresh folder of the shared checkpoint root.
    """
    out, feats = out or scratch_dir(spark, "explained"), features(spark, root)
    SK.export_table(CU.build_dataset(feats, drop_outliers=False), f"{out}/full_dataset", ("csv",))
    explained = materialize(CU.explain_dataset(read_table(spark, root, "guarantees"), feats), "explained")
    counts = explained.groupBy("reason").agg(F.count("*").alias("records"))
    counts.coalesce(1).write.parquet(f"{out}/reasons")
    for row in spark.read.parquet(f"{out}/reasons").collect():
        LOG.info("%s: %d records", row["reason"], row["records"])
    return explained


def dataset_overview(spark: SparkSession, root: str) -> DataFrame:
    """Overview metrics of the unfiltered datamart (read once from its materialised copy)."""
    return PR.dataset_overview(features(spark, root).drop(
        "duration_days", "issue_year", "start_year", "end_year", "file_size_mb"))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing and distinct counts of every datamart column."""
    return PR.column_profile(wide_columns(datamart(spark, root)))


def histogram(spark: SparkSession, root: str) -> DataFrame:
    """Fifty-bin histogram of the datamart amount (bounds and counts read one materialised copy)."""
    return PR.histogram(features(spark, root), "sum", 50, log10=False)


def yearly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Filtered rows per year of issue, start and end."""
    return PR.yearly_counts(filtered(spark, root))


def empty_string_audit(spark: SparkSession, root: str) -> DataFrame:
    """Empty-string cells per text column of the dataset."""
    return PR.empty_string_audit(dataset(spark, root))


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Download-status frequencies of the latest manifest rows."""
    g, f = read_table(spark, root, "guarantees"), read_table(spark, root, "guarantee_files")
    return PR.value_counts(SN.latest_files(f, g), "download_status")


def top_n_with_other(spark: SparkSession, root: str) -> DataFrame:
    """The twelve most frequent banks of the filtered rows, then 'Other'."""
    return PR.top_n_with_other(filtered(spark, root), "bank_name", 12)


def top_banks_by_label(spark: SparkSession, root: str) -> DataFrame:
    """The nine most frequent bank short names over all attributes rows, then 'Other'."""
    return PR.top_banks_by_label(read_table(spark, root, "attributes"), 9)


def top_k(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen most common chosen-file extensions of the filtered rows."""
    return PR.top_k_extensions(filtered(spark, root), 15)


def sample_at_most(spark: SparkSession, root: str) -> DataFrame:
    """A seeded sample of at most 10,000 datamart rows."""
    return PR.sample_at_most(datamart(spark, root), 10000, "id", 42).select("id", "stored_path")


def log_log_pairs(spark: SparkSession, root: str) -> DataFrame:
    """log10 amount and file size pairs of the filtered rows, at most 5,000."""
    return PR.log_log_pairs(filtered(spark, root), 5000, 42)


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Banks of filtered rows whose chosen file has no extension."""
    return PR.banks_without_extension(filtered(spark, root))


def chosen_pdf_pages(spark: SparkSession, root: str, rows: DataFrame | None = None, fingerprints: str | None = None) -> DataFrame:
    """Page count of every filtered row whose chosen file is a PDF; null when uncountable.

    Pages are counted in the scan stage, so only (name, count) pairs reach the join. `fingerprints` names a table of page
    counts kept from job to job, by which unchanged files are not read again.
    """
    from bgmart.functions.text import file_extension, store_relative_path
    from bgmart.sources.store import hashes_of

    rows = rows if rows is not None else filtered(spark, root)
    pdfs = rows.filter(file_extension("stored_filename", "alnum") == "pdf").select(
        "id", store_relative_path("stored_path").alias("rel_path"))
    store = known_store(read_table(spark, root, "attachment_blobs"), fingerprints)
    pages = hashes_of(store.where(F.lower("path").endswith(".pdf"))).select("rel_path", F.col("pdf_pages").alias("page_count"))
    return pdfs.join(pages, "rel_path", "left").select("id", "page_count")


def capped_counts(spark: SparkSession, root: str, fingerprints: str | None = None) -> DataFrame:
    """Distribution of chosen PDFs' page counts in buckets 1 to 10 and '10+'."""
    return PR.capped_counts(chosen_pdf_pages(spark, root, fingerprints=fingerprints), "page_count", 10)


def describe_numeric(spark: SparkSession, root: str, fingerprints: str | None = None) -> DataFrame:
    """Count, mean, std, min, quartiles and max of amount, duration, file size and PDF pages."""
    rows = filtered(spark, root)
    with_pages = materialize(rows.join(chosen_pdf_pages(spark, root, rows, fingerprints), "id", "left").select(
        "id", "sum", "duration_days", "file_size_mb", "page_count"), "described")
    return describe_columns(with_pages, ["sum", "duration_days", "file_size_mb", "page_count"])


def _as_report(step: str | None, df: DataFrame, name_col: str, value_cols: list[str],
               step_col: str | None = None) -> DataFrame:
    """Rows of a partial report as (step, item, value) text triples; `step_col` names the step per row."""
    cells = F.array(*[F.struct(F.lit(v).alias("k"), F.col(v).cast("string").alias("v")) for v in value_cols])
    item = F.col(name_col).cast("string") if name_col else F.lit(None).cast("string")
    step_value = F.col(step_col) if step_col else F.lit(step)
    return df.select(step_value.alias("_step"), item.alias("_item"), F.inline(cells)).select(
        F.col("_step").alias("step"),
        F.concat_ws(".", F.array_compact(F.array("_item", "k"))).alias("item"),
        F.col("v").alias("value"),
    )


def analysis_report(spark: SparkSession, root: str) -> DataFrame:
    """Runs the whole analysis in order and returns it as one (step, item, value) table.

    The datamart and the outlier-filtered rows are each written once to the
    shared checkpoint folder, so every step reads a materialised table
    instead of re-running the consolidation plan.
    """
    feats = features(spark, root)
    wide = feats
    ranged, range_report = CU.filter_range(feats)
    kept, iqr_report = CU.filter_iqr(ranged)
    kept = materialize(kept, "filtered")
    dataset = CU.dataset_columns(kept)
    hist = PR.histograms(kept, {
        "histogram_sum": ("sum", 50, False),
        "histogram_log_sum": ("sum", 50, True),
        "histogram_duration": ("duration_days", 50, False),
        "histogram_log_size": ("file_size_mb", 50, True),
    })
    tops = PR.top_lists(PR.label_rows(kept, {
        "top_banks": F.col("bank_name"),
        "top_legal_forms": F.col("bene_type"),
        "top_coverage": F.col("coverage_type"),
        "top_regions": F.col("bene_region"),
        "top_extensions": PR.extension_label("stored_filename"),
    }), {"top_banks": (12, True), "top_legal_forms": (12, True), "top_coverage": (12, True),
         "top_regions": (15, True), "top_extensions": (15, False)})
    parts = [
        _as_report("overview", PR.dataset_overview(wide), "metric", ["value"]),
        _as_report("range_filter", range_report, "", ["lower", "upper", "removed"]),
        _as_report("iqr_filter", iqr_report, "", ["lower", "upper", "removed"]),
        _as_report("column_profile", PR.column_profile(wide_columns(kept)), "column_name",
                   ["non_null", "missing", "missing_pct", "n_unique"]),
        _as_report(None, hist, "bin", ["lo", "hi", "count"], step_col="histogram"),
        _as_report("yearly_counts", PR.yearly_counts(kept).select(
            F.concat_ws(":", "field", "year").alias("k"), "count"), "k", ["count"]),
        _as_report(None, tops, "label", ["rank", "count"], step_col="list_name"),
        _as_report("page_counts", PR.capped_counts(chosen_pdf_pages(spark, root, kept), "page_count", 10),
                   "bucket", ["count"]),
        _as_report("log_log_pairs", PR.log_log_pairs(kept), "id", ["log_sum", "log_size"]),
        _as_report("describe", describe_columns(kept), "column_name",
                   ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]),
        _as_report("dataset", dataset.agg(F.count("*").alias("rows")), "", ["rows"]),
        _as_report("dataset_empty_strings", PR.empty_string_audit(dataset), "column_name", ["count"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def describe_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per numeric column, in column order.

    The columns are unpivoted once: moments come from one partial aggregation
    by column, quartiles from a few counting passes (`exact_column_quantiles`),
    so that no column is sorted or gathers in one task. They read `df` anew, which should be a written table.
    """
    from bgmart.operators.history import exact_column_quantiles

    cols = cols or ["sum", "duration_days", "file_size_mb"]
    cells = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"),
                               F.col(c).cast("double").alias("x")) for i, c in enumerate(cols)])
    x = F.col("x")
    moments = df.select(F.inline(cells)).groupBy("position", "column_name").agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), F.max(x).alias("max"))
    q = exact_column_quantiles(df, cols, [0.25, 0.5, 0.75])
    return moments.join(q, "column_name", "left").orderBy("position").select(
        "column_name", "count", "mean", "std", "min",
        F.col("q_0_25").alias("p25"), F.col("q_0_5").alias("p50"), F.col("q_0_75").alias("p75"), "max")


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the analysis queries over the collection tables return.

FEATURES_SQL = f"""
SELECT *, CAST(end_date - start_date AS INTEGER) AS duration_days, year(issue_date) AS issue_year,
  year(start_date) AS start_year, year(end_date) AS end_year, _size_bytes / 1048576.0 AS file_size_mb
FROM ({DATAMART_SQL})
"""

DERIVE_FEATURES_SQL = f"""
SELECT id, duration_days, CAST(issue_year AS INTEGER) AS issue_year, CAST(start_year AS INTEGER) AS start_year,
  CAST(end_year AS INTEGER) AS end_year, file_size_mb
FROM ({FEATURES_SQL})
"""

RANGED_SQL = f"SELECT * FROM ({FEATURES_SQL}) WHERE duration_days IS NULL OR duration_days BETWEEN 0 AND 10000"

FILTER_RANGE_SQL = f"SELECT id, duration_days FROM ({RANGED_SQL})"

IQR_KEPT_SQL = f"""
WITH r AS ({RANGED_SQL}),
q AS (SELECT quantile_cont(CAST(duration_days AS DOUBLE), 0.25) AS q1,
             quantile_cont(CAST(duration_days AS DOUBLE), 0.75) AS q3 FROM r WHERE duration_days IS NOT NULL)
SELECT r.* FROM r, q
WHERE r.duration_days IS NULL OR q.q1 IS NULL
   OR r.duration_days BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)
"""

FILTER_IQR_SQL = f"SELECT id, duration_days FROM ({IQR_KEPT_SQL})"

BUILD_DATASET_SQL = f"""
SELECT * FROM (
  SELECT id, bank_inn, bank_name, pcpl_inn, bene_inn, issue_date, start_date, end_date, sum,
    CASE WHEN TRY_CAST(currency_from_value AS BIGINT) = 643 THEN 'RUB' END AS currency,
    ikz, stored_filename, stored_path
  FROM ({IQR_KEPT_SQL}) WHERE pcpl_type = 'Юридическое лицо РФ')
WHERE COLUMNS(*) IS NOT NULL
"""

_FULL_COLUMNS = ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in schemas.DATASET_COLUMNS)
EXPLAIN_DATASET_SQL = f"""
WITH w AS (SELECT *, CASE WHEN TRY_CAST(currency_from_value AS BIGINT) = 643 THEN 'RUB' END AS currency FROM ({DATAMART_SQL})),
m AS (SELECT id, list_filter([{_FULL_COLUMNS}], lambda x: x IS NOT NULL) AS missing, pcpl_type IS NOT DISTINCT FROM 'Юридическое лицо РФ' AS domestic FROM w)
SELECT g.id, CASE WHEN m.id IS NULL THEN 'no_file' WHEN g.id NOT IN (SELECT id FROM ({RANGED_SQL})) THEN 'duration_range'
    WHEN g.id NOT IN (SELECT id FROM ({IQR_KEPT_SQL})) THEN 'duration_iqr' WHEN NOT domestic THEN 'principal_type'
    WHEN len(missing) > 0 THEN 'missing_values' ELSE 'kept' END AS reason,
  missing AS missing_columns, coalesce(domestic AND len(missing) = 0, false) AS in_full_dataset
FROM (SELECT DISTINCT id FROM guarantees) g LEFT JOIN m ON m.id = g.id
"""

VALUE_COUNTS_SQL = """
WITH k AS (SELECT id, max(run_id) AS run_id FROM guarantees GROUP BY id),
lf AS (SELECT DISTINCT f.* FROM guarantee_files f JOIN k ON f.id = k.id AND f.run_id = k.run_id)
SELECT CAST(download_status AS VARCHAR) AS value, count(*) AS count FROM lf
WHERE download_status IS NOT NULL GROUP BY 1
"""

TOP_BANKS_BY_LABEL_SQL = r"""
WITH v AS (
  SELECT regexp_replace(field_value, '^[\s\x{0B}\x{85}\p{Z}\x{1C}-\x{1F}]+|[\s\x{0B}\x{85}\p{Z}\x{1C}-\x{1F}]+$', '', 'g')
         AS label
  FROM attributes WHERE field_name = 'Сокращенное наименование банка'),
c AS (SELECT label, count(*) AS count FROM v WHERE label <> '' GROUP BY label),
r AS (SELECT row_number() OVER (ORDER BY count DESC, label) AS rank, label, count FROM c)
SELECT CAST(rank AS INTEGER) AS rank, label, count FROM r WHERE rank <= 9
UNION ALL
SELECT CAST((SELECT count(*) FROM r WHERE rank <= 9) + 1 AS INTEGER), 'Other', CAST(sum(count) AS BIGINT)
FROM r WHERE rank > 9 HAVING sum(count) > 0
"""

TOP_N_WITH_OTHER_SQL = f"""
WITH v AS (SELECT CAST(bank_name AS VARCHAR) AS label FROM ({IQR_KEPT_SQL}) WHERE bank_name IS NOT NULL),
c AS (SELECT label, count(*) AS count FROM v GROUP BY label),
r AS (SELECT row_number() OVER (ORDER BY count DESC, label) AS rank, label, count FROM c)
SELECT CAST(rank AS INTEGER) AS rank, label, count FROM r WHERE rank <= 12
UNION ALL
SELECT CAST((SELECT count(*) FROM r WHERE rank <= 12) + 1 AS INTEGER), 'Other', CAST(sum(count) AS BIGINT)
FROM r WHERE rank > 12 HAVING sum(count) > 0
"""

TOP_K_SQL = rf"""
WITH e AS (SELECT '.' || lower(nullif(regexp_extract(stored_filename, '\.([A-Za-z0-9]+)$', 1), '')) AS extension
           FROM ({IQR_KEPT_SQL})),
c AS (SELECT extension, count(*) AS count FROM e WHERE extension IS NOT NULL GROUP BY extension),
r AS (SELECT row_number() OVER (ORDER BY count DESC, extension) AS rank, extension, count FROM c)
SELECT CAST(rank AS INTEGER) AS rank, extension, count FROM r WHERE rank <= 15
"""

YEARLY_COUNTS_SQL = f"""
WITH k AS ({IQR_KEPT_SQL}),
y AS (SELECT 'issue_date' AS field, year(issue_date) AS year FROM k
      UNION ALL SELECT 'start_date', year(start_date) FROM k
      UNION ALL SELECT 'end_date', year(end_date) FROM k)
SELECT field, CAST(year AS INTEGER) AS year, count(*) AS count FROM y WHERE year IS NOT NULL GROUP BY field, year
"""

DISTINCT_VALUES_SQL = rf"""
SELECT DISTINCT bank_inn, bank_name FROM ({IQR_KEPT_SQL})
WHERE NOT regexp_matches(coalesce(stored_filename, ''), '\.[^.]+$')
"""

DATASET_TEXT_COLUMNS = ["bank_inn", "bank_name", "pcpl_inn", "bene_inn", "currency", "ikz", "stored_filename",
                        "stored_path"]

EMPTY_STRING_AUDIT_SQL = f"WITH d AS ({BUILD_DATASET_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} = '') AS count FROM d" for c in DATASET_TEXT_COLUMNS
)

COLUMN_PROFILE_SQL = f"WITH w AS ({DATAMART_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(\"{c}\") AS non_null, count(*) - count(\"{c}\") AS missing, "
    f"round_even(100.0 * (count(*) - count(\"{c}\")) / count(*), 2) AS missing_pct, "
    f"count(DISTINCT \"{c}\") AS n_unique FROM w"
    for c, _ in schemas.WIDE_COLUMNS
)

HISTOGRAM_SQL = f"""
WITH v AS (SELECT CAST(sum AS DOUBLE) AS v FROM ({DATAMART_SQL}) WHERE sum IS NOT NULL),
s AS (SELECT min(v) AS lo0, max(v) AS hi0 FROM v),
w AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM s WHERE lo0 IS NOT NULL),
c AS (SELECT least(greatest(CAST(floor((v - lo) / ((hi - lo) / 50)) AS INTEGER) + 1, 1), 50) AS bin, count(*) AS n
      FROM v, w GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51))
SELECT g.bin, lo + (g.bin - 1) * ((hi - lo) / 50) AS lo, lo + g.bin * ((hi - lo) / 50) AS hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM g CROSS JOIN w LEFT JOIN c ON c.bin = g.bin
"""

_WIDE_NAMES = [c for c, _ in schemas.WIDE_COLUMNS]

DATASET_OVERVIEW_SQL = f"""
WITH w AS ({DATAMART_SQL}),
m AS (SELECT count(*)::DOUBLE AS rows, count(DISTINCT id)::DOUBLE AS distinct_ids, {len(_WIDE_NAMES)}.0 AS columns,
        100.0 * ({" + ".join(f'count(*) FILTER (WHERE "{c}" IS NULL)' for c in _WIDE_NAMES)})
          / (count(*) * {len(_WIDE_NAMES)}) AS mean_missing_pct,
        100.0 * count(_size_bytes) / count(*) AS files_present_pct,
        coalesce(sum(_size_bytes), 0) / 1073741824.0 AS total_gb,
        avg(_size_bytes) / 1048576.0 AS mean_mb,
        quantile_cont(_size_bytes::DOUBLE, 0.5) / 1048576.0 AS median_mb
      FROM w)
SELECT metric, round_even(value, 2) AS value FROM m
UNPIVOT (value FOR metric IN (rows, distinct_ids, columns, mean_missing_pct, files_present_pct, total_gb, mean_mb,
                              median_mb))
"""
