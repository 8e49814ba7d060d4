"""The typed datamart: one row per latest record version that has a chosen existing file.

Everything here is aggregation and equi-joins keyed by record id, planned
so that a record with a very large number of rows (thousands of document
revisions) is reduced by partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bgmart import config
from bgmart.functions import text as TX
from bgmart.functions import values as V
from bgmart.operators import snapshot

DOC_META_LABELS = {
    "published": config.LABEL_PUBLISHED,
    "redaction": config.LABEL_REDACTION,
    "number": config.LABEL_NUMBER,
}


def latest_attributes(attributes: DataFrame, guarantees: DataFrame, blank_as_null: bool = True) -> DataFrame:
    """Attribute rows of the latest versions; blank values (empty or white space) as null."""
    rows = snapshot.align_to_latest(attributes, guarantees)
    if blank_as_null:
        rows = rows.withColumn("field_value", TX.blank_to_null("field_value"))
    return rows


def _first_by_ordinal(cond, value="field_value"):
    """Value of the lowest-ordinal row meeting `cond` (min over a struct ignores non-matching rows)."""
    return F.min(F.when(cond, F.struct(F.col("ordinal").alias("o"), F.col(value).alias("v"))))["v"]


def pivot_document_meta(latest_attrs: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """One row per (id, document_index) of the document section with a column per label.

    Each column holds the non-null, non-empty value of its label with the
    lowest ordinal. Absent labels give null columns rather than errors.
    """
    labels = labels or DOC_META_LABELS
    docs = latest_attrs.filter(
        (F.col("section") == config.SECTION_DOCS) & F.col("document_index").isNotNull()
    )
    filled = F.col("field_value").isNotNull() & (F.col("field_value") != F.lit(""))
    return docs.groupBy("id", "document_index").agg(
        *[_first_by_ordinal(filled & (F.col("field_name") == lbl)).alias(name) for name, lbl in labels.items()]
    )


def current_documents(doc_meta: DataFrame) -> DataFrame:
    """Revisions in force: redaction contains 'Действующая' (case-sensitive; null is not in force)."""
    return doc_meta.filter(F.col("redaction").contains(config.IN_FORCE_MARK)).select("id", "document_index")


CHOSEN_COLUMNS = ["id", "run_id", "file_index", "document_index", "stored_filename", "stored_path", "sha256", "size_bytes"]
META_COLUMNS = ["published", "redaction", "number"]


def _single(lo: str, hi: str):
    """True when the smallest and greatest hash agree (exactly one distinct hash)."""
    return F.coalesce(F.col(lo) == F.col(hi), F.lit(False))


def choose_file(file_stats: DataFrame, doc_meta: DataFrame) -> DataFrame:
    """One authoritative existing file per record, in three stages, with its document's metadata.

    (1) if any candidate belongs to a document in force, only those compete;
    (2) if the competitors hold exactly one distinct non-empty sha256, the
    hashless ones drop out; (3) the smallest file wins, then the lowest
    file_index. Candidates are joined once to the revision metadata on
    (id, document_index), which spreads a record with many revisions over
    many keys; all four possible competitor sets are then reduced in a single
    aggregation by id, which is partial (map-side) and so safe for records
    with very many files. The winner carries its revision's publication,
    state and number.
    """
    cand = (
        file_stats.filter("file_exists")
        .join(doc_meta.select("id", "document_index", *META_COLUMNS), ["id", "document_index"], "left")
        .withColumn("is_current", F.coalesce(F.col("redaction").contains(config.IN_FORCE_MARK), F.lit(False)))
        .withColumn("has_hash", F.col("sha256").isNotNull() & (F.col("sha256") != F.lit("")))
    )
    carried = [c for c in CHOSEN_COLUMNS if c != "id"] + META_COLUMNS
    order_key = F.struct(
        F.coalesce("size_bytes", F.lit(2**62)).alias("k_size"),
        F.col("file_index").alias("k_index"),
        *[F.col(c) for c in carried],
    )
    cur, hashed = F.col("is_current"), F.col("has_hash")
    agg = cand.groupBy("id").agg(
        F.max("is_current").alias("any_current"),
        F.min(F.when(cur & hashed, F.col("sha256"))).alias("cur_lo"),
        F.max(F.when(cur & hashed, F.col("sha256"))).alias("cur_hi"),
        F.min(F.when(hashed, F.col("sha256"))).alias("all_lo"),
        F.max(F.when(hashed, F.col("sha256"))).alias("all_hi"),
        F.min(F.when(cur, order_key)).alias("win_cur"),
        F.min(F.when(cur & hashed, order_key)).alias("win_cur_hashed"),
        F.min(order_key).alias("win_all"),
        F.min(F.when(hashed, order_key)).alias("win_all_hashed"),
    )
    winner = F.when(
        F.col("any_current"),
        F.when(_single("cur_lo", "cur_hi"), F.col("win_cur_hashed")).otherwise(F.col("win_cur")),
    ).otherwise(F.when(_single("all_lo", "all_hi"), F.col("win_all_hashed")).otherwise(F.col("win_all")))
    return agg.select("id", winner.alias("w")).select("id", *[F.col(f"w.{c}").alias(c) for c in carried])


def restrict_to_selected(latest: DataFrame, chosen: DataFrame) -> DataFrame:
    """Latest guarantees rows of records that have a chosen file, whatever their status."""
    return latest.join(chosen.select("id"), "id", "left_semi")


def selected_document_meta(chosen: DataFrame) -> DataFrame:
    """Publication time (Moscow local read as UTC), revision state and number of each chosen file's document."""
    return chosen.select(
        "id",
        V.parse_local_timestamp("published").alias("published_time"),
        F.col("redaction").alias("redaction_type"),
        F.col("number").alias("guarantee_number"),
    )


def _sql_text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _priority_pick(section: str, labels: list[str]):
    """Struct (priority, ordinal, label, value) of the highest-priority present label, lowest ordinal on ties.

    Written as one SQL expression so that building a plan with many picks
    costs one parse per pick.
    """
    names = ", ".join(_sql_text(x) for x in labels)
    return F.expr(
        f"min(CASE WHEN section = {_sql_text(section)} AND field_name IN ({names}) "
        f"THEN named_struct('p', array_position(array({names}), field_name), 'o', ordinal, "
        f"'label', field_name, 'value', field_value) END)"
    )


def pick_attributes(latest_attrs: DataFrame, section: str = config.SECTION_BANK, labels: list[str] | None = None) -> DataFrame:
    """Per record, the value of the highest-priority label present in a section.

    A present label wins even when its value is empty: no coalescing across labels.
    """
    labels = labels or ["ИНН"]
    picked = latest_attrs.groupBy("id").agg(_priority_pick(section, labels).alias("pick"))
    return picked.filter(F.col("pick").isNotNull()).select("id", "pick.label", "pick.value")


def _prefix_pick(section: str, prefix: str):
    return F.expr(
        f"min(CASE WHEN section = {_sql_text(section)} AND startswith(field_name, {_sql_text(prefix)}) "
        f"THEN named_struct('o', ordinal, 'label', field_name, 'value', field_value) END)"
    )


def pick_by_prefix(latest_attrs: DataFrame, section: str = config.SECTION_TERMS, prefix: str = config.AMOUNT_PREFIX) -> DataFrame:
    """Per record, the lowest-ordinal field whose label starts with `prefix`, with that label."""
    picked = latest_attrs.groupBy("id").agg(_prefix_pick(section, prefix).alias("pick"))
    return picked.filter(F.col("pick").isNotNull()).select("id", "pick.label", "pick.value")


def revision_and_field_picks(latest_attrs: DataFrame, field_map: dict | None = None) -> DataFrame:
    """One aggregation over a record's latest attributes, grouped by (id, document_index).

    Groups with a document_index hold a revision's metadata (first non-empty
    publication, state and number); the group with a null document_index
    holds the record's other fields, picked by label priority. One shuffle
    serves both, and a record with thousands of revisions spreads over
    thousands of keys.
    """
    field_map = field_map or config.FIELD_MAP
    filled = F.col("field_value").isNotNull() & (F.col("field_value") != F.lit(""))
    docs = (F.col("section") == config.SECTION_DOCS) & F.col("document_index").isNotNull()
    meta = [_first_by_ordinal(docs & filled & (F.col("field_name") == lbl)).alias(name)
            for name, lbl in DOC_META_LABELS.items()]
    picks = [_priority_pick(section, labels)["value"].alias(name) for name, (section, labels) in field_map.items()]
    lower = _prefix_pick(config.SECTION_TERMS, config.AMOUNT_PREFIX).alias("_lower")
    return latest_attrs.groupBy("id", "document_index").agg(*meta, *picks, lower)


def build_wide_table(guarantees: DataFrame, attributes: DataFrame, files: DataFrame, store_idx: DataFrame) -> DataFrame:
    """The 31-column datamart, typed and cleaned."""
    return clean_wide(pick_wide(guarantees, attributes, files, store_idx))


def pick_wide(guarantees: DataFrame, attributes: DataFrame, files: DataFrame, store_idx: DataFrame) -> DataFrame:
    """The datamart's rows with the texts that its columns are made from.

    Of the attributes, only rows with a label that some column needs leave the scan; revision
    metadata and the other fields are read apart, each with its own pushed filter.
    """
    latest = snapshot.latest_keys(guarantees)
    labels = {*DOC_META_LABELS.values(), *(label for _, names in config.FIELD_MAP.values() for label in names)}
    needed = F.col("field_name").isin(sorted(labels)) | F.col("field_name").startswith(config.AMOUNT_PREFIX)
    attrs = attributes.where(needed).join(latest, ["id", "run_id"], "left_semi").withColumn(
        "field_value", TX.blank_to_null("field_value"))
    grouped = revision_and_field_picks(attrs)
    doc_meta = grouped.filter(F.col("document_index").isNotNull()).select("id", "document_index", *META_COLUMNS)
    fields = grouped.filter(F.col("document_index").isNull()).select(
        "id", *config.FIELD_MAP.keys(),
        F.col("_lower.value").alias("sum_lower"), F.col("_lower.label").alias("currency_from_label"),
    )
    file_rows = files.join(latest, ["id", "run_id"], "left_semi").dropDuplicates()
    stats = snapshot.with_store_match(file_rows, store_idx)
    chosen = choose_file(stats, doc_meta)
    return chosen.join(fields, "id", "left")


def clean_wide(raw: DataFrame) -> DataFrame:
    """Typing and cleaning of the picked raw fields into the datamart's columns."""
    c = F.col
    sum_value = F.coalesce(V.parse_amount("sum_summary"), V.parse_amount("sum_lower"))
    return raw.select(
        c("id").cast("long").alias("id"),
        c("run_id").cast("long").alias("run_id"),
        c("bank_inn"),
        TX.normalize_text("bank_name").alias("bank_name"),
        c("pcpl_inn"),
        TX.normalize_text("pcpl_name").alias("pcpl_name"),
        TX.strip_trailing_code("pcpl_region").alias("pcpl_region"),
        TX.strip_trailing_code("pcpl_city").alias("pcpl_city"),
        c("pcpl_type"),
        c("bene_inn"),
        TX.normalize_text("bene_name").alias("bene_name"),
        TX.strip_trailing_code("bene_region").alias("bene_region"),
        TX.strip_trailing_code("bene_city").alias("bene_city"),
        TX.normalize_legal_form("bene_type").alias("bene_type"),
        V.parse_date("issue_date").alias("issue_date"),
        V.parse_date("start_date").alias("start_date"),
        F.coalesce(V.parse_date("end_date"), V.parse_date("end_date_fallback")).alias("end_date"),
        c("sum_summary"),
        c("sum_lower"),
        TX.normalize_text("currency_from_label").alias("currency_from_label"),
        c("ikz"),
        c("coverage_type"),
        F.coalesce(c("guarantee_number"), c("number")).alias("guarantee_number"),
        V.parse_local_timestamp("published").alias("published_time"),
        c("redaction").alias("redaction_type"),
        c("stored_filename"),
        c("stored_path"),
        c("sha256"),
        V.currency_symbol("sum_summary").alias("currency_symbol"),
        V.currency_code("sum_lower").alias("currency_from_value"),
        sum_value.alias("sum"),
        c("size_bytes").alias("_size_bytes"),
    )


def wide_columns(wide: DataFrame) -> DataFrame:
    """The datamart without helper columns."""
    return wide.drop(*[x for x in wide.columns if x.startswith("_")])


def apply_fallbacks(wide: DataFrame) -> DataFrame:
    """The three fallback results of each row: guarantee number, amount and end date."""
    return wide.select("id", "guarantee_number", "sum", "end_date")


def extract_currency(wide: DataFrame) -> DataFrame:
    """Currency symbol, code and RUB flag per datamart row."""
    return wide.select(
        "id", "currency_symbol", "currency_from_value", V.currency_name("currency_from_value").alias("currency")
    )
