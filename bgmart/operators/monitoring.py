"""What a data team watches between runs: field coverage, card changes, the store, the history, exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bgmart import config
from bgmart.functions.text import WHITESPACE_RUN, collapse_whitespace, store_relative_path
from bgmart.functions.values import parse_amount, parse_date
from bgmart.session import materialize

DOWNLOAD_STATUSES = ["DOWNLOADED", "SKIPPED_EXISTS", "SKIPPED_OFFLINE", "FAILED_NOT_FOUND", "FAILED_ERROR_PAGE",
                     "FAILED_STALLED", "FAILED_TIMEOUT", "FAILED_MISSING"]
#: What makes two different rows of a table contradict each other.
ROW_KEYS = {"guarantees": ["run_id", "id"], "attributes": ["run_id", "id", "ordinal"],
            "guarantee_files": ["run_id", "id", "file_index"]}
KNOWN_STATUSES = {"guarantees": ("status", config.STATUSES), "guarantee_files": ("download_status", DOWNLOAD_STATUSES)}


def attribute_coverage(attributes: DataFrame) -> DataFrame:
    """How many records have and fill each field in every run, as a share of those with the field's section.

    Every run is listed with every field of any run, so a field that the registry dropped or has
    not yet added shows zeros. The percentage is null if no record of the run has the section.
    """
    filled = collapse_whitespace("field_value") != F.lit("")
    per_record = attributes.groupBy("run_id", "section", "field_name", "id").agg(F.max(filled).alias("filled"))
    fields = materialize(per_record.groupBy("run_id", "section", "field_name").agg(
        F.count("*").alias("records"), F.count_if("filled").alias("filled")), "field-counts")
    sections = attributes.select("run_id", "section", "id").distinct().groupBy("run_id", "section").agg(
        F.count("*").alias("section_records"))
    runs = fields.select(F.collect_set("run_id")).scalar()
    grid = fields.select("section", "field_name").distinct().withColumn("run_id", F.explode(runs))
    counts = grid.join(fields, ["run_id", "section", "field_name"], "left").join(sections, ["run_id", "section"], "left")
    return counts.fillna(0, ["section_records", "records", "filled"]).select(
        "run_id", "section", "field_name", "section_records", "records", "filled",
        F.try_divide(F.lit(100.0) * F.col("filled"), "section_records").alias("filled_pct"))


def field_changes(attributes: DataFrame) -> DataFrame:
    """Values that a record's section gained or lost against the run before that has the section.

    Values are compared with white space collapsed; empty ones are ignored. Both sides of the join are
    written first, so that adaptive execution can split a record with very many values.
    """
    values = materialize(
        attributes.groupBy("id", "section", "field_name", collapse_whitespace("field_value").alias("field_value"))
        .agg(F.collect_set("run_id").alias("seen")), "field-values")
    runs = materialize(values.select("id", "section", F.explode("seen").alias("run_id"))
                       .groupBy("id", "section").agg(F.sort_array(F.collect_set("run_id")).alias("runs"))
                       .where(F.size("runs") > 1), "section-runs")
    steps = F.transform(F.slice("runs", 2, F.size("runs")), lambda run, i: F.struct(
        F.get("runs", i).alias("previous_run_id"), run.alias("run_id"),
        F.array_contains("seen", F.get("runs", i)).alias("before"), F.array_contains("seen", run).alias("after")))
    changed = F.filter(steps, lambda step: step["before"] != step["after"])
    return values.where("field_value != ''").join(runs, ["id", "section"]).select(
        "id", "section", "field_name", "field_value", F.inline(changed)).select(
        "id", "previous_run_id", "run_id", "section", "field_name", "field_value",
        F.when(F.col("after"), "added").otherwise("removed").alias("change"))


def reconcile_store(files: DataFrame, blobs: DataFrame) -> DataFrame:
    """Every file that a manifest claims or the store holds, with its state.

    A file is 'missing' (claimed, not stored), 'unclaimed' (stored, not claimed), or judged by the hashes that
    its newest claims record: 'sound', 'damaged', or 'unverified' without any. Empty stored files count
    as not stored. Content is hashed where it is read, and only hashes move.
    """
    claims = files.withColumn("file", store_relative_path("stored_path")).where("file is not null")
    newest = claims.groupBy("file", "run_id").agg(
        F.collect_set(F.lower(F.nullif("sha256", F.lit("")))).alias("hashes")).groupBy("file").agg(
        F.max("run_id").alias("last_run_id"), F.max_by("hashes", "run_id").alias("hashes"))
    stored = blobs.where("length > 0").select(
        store_relative_path("path").alias("file"), "path",
        F.struct(F.col("length").alias("size_bytes"), F.sha2("content", 256).alias("content_sha256")).alias("found"),
    ).where("file is not null").groupBy("file").agg(F.min_by("found", "path").alias("found"))
    state = (F.when(F.col("found").isNull(), "missing").when(F.col("last_run_id").isNull(), "unclaimed")
             .when(F.size("hashes") == 0, "unverified")
             .when(F.array_contains("hashes", F.col("found.content_sha256")), "sound").otherwise("damaged"))
    return newest.join(stored, "file", "full").select("file", state.alias("state"), "last_run_id", "found.*")


def mark_problems(name: str, rows: DataFrame, guarantees: DataFrame) -> DataFrame:
    """The distinct rows of a collection table, with how often each occurs (`copies`) and its `problems`.

    Problems are 'conflicting' (another row has the same key), 'orphaned' (its record and run have no guarantees row)
    and 'unknown_status'. Null warnings equal an empty list.
    """
    if "warnings" in rows.columns:
        rows = rows.withColumn("warnings", F.coalesce("warnings", F.array().cast("array<string>")))
    keys = ROW_KEYS[name]
    rows = materialize(rows.groupBy(*rows.columns).agg(F.count("*").alias("copies")), f"distinct-{name}")
    shared = materialize(rows.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1")
                         .select(*keys, F.lit(True).alias("_conflicting")), "shared-keys")
    marked = rows.join(shared, keys, "left")
    found = [F.when(F.col("_conflicting"), "conflicting")]
    if name != "guarantees":
        known = materialize(guarantees.select("run_id", "id").distinct().withColumn("_known", F.lit(True)), "known-records")
        marked = marked.join(known, ["run_id", "id"], "left")
        found.append(F.when(F.col("_known").isNull(), "orphaned"))
    if name in KNOWN_STATUSES:
        column, known_values = KNOWN_STATUSES[name]
        found.append(F.when(~F.coalesce(F.col(column).isin(known_values), F.lit(False)), "unknown_status"))
    return marked.select(*rows.columns, F.array_compact(F.array(*found)).alias("problems"))


def count_problems(name: str, marked: DataFrame) -> DataFrame:
    """One row per problem that a table can have, zero counts included."""
    problems = ["conflicting"] + ["orphaned"] * (name != "guarantees") + ["unknown_status"] * (name in KNOWN_STATUSES)
    counts = marked.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated"),
                        *[F.count_if(F.array_contains("problems", p)).alias(p) for p in problems])
    return counts.select(F.lit(name).alias("table_name"), F.inline(F.array(
        *[F.struct(F.lit(p).alias("problem"), F.col(p).alias("rows")) for p in ["repeated", *problems]])))


def bank_exposure(wide: DataFrame) -> DataFrame:
    """Guarantees in force at each month end, and their amount, per bank and currency code.

    A guarantee counts in every month whose last day lies between its start and end, both included.
    Rows without a bank, a start, an end or an amount are left out.
    """
    months = F.when(F.col("start_date") <= F.col("end_date"), F.sequence(
        F.trunc("start_date", "month"), F.trunc("end_date", "month"), F.expr("interval 1 month")))
    return (wide.dropna(subset=["bank_inn", "start_date", "end_date", "sum"])
            .select("bank_inn", F.col("currency_from_value").alias("currency_code"), "sum", "end_date",
                    F.explode(months).alias("month"))
            .withColumn("month_end", F.last_day("month")).where("month_end <= end_date")
            .groupBy("month_end", "bank_inn", "currency_code")
            .agg(F.count("*").alias("guarantees"), F.sum("sum").alias("amount")))


#: Columns that name each kind of party in the datamart.
PARTIES = {"bank": ("bank_inn", "bank_name"), "principal": ("pcpl_inn", "pcpl_name"), "beneficiary": ("bene_inn", "bene_name")}


def party_register(wide: DataFrame) -> DataFrame:
    """One row for each tax number in the datamart, over all roles.

    Parties are first counted by number and name, so that a bank named in a large share of the rows is one row in each
    task. The name is the most frequent one, ties by code points.
    """
    parties = F.array(*[F.struct(F.lit(role).alias("role"), F.regexp_replace(inn, WHITESPACE_RUN, "").alias("inn"), F.col(name).alias("name"))
                        for role, (inn, name) in PARTIES.items()])
    named = wide.select("issue_date", F.inline(parties)).where("inn != ''").groupBy("inn", "name").agg(
        F.count("*").alias("n"), F.min("issue_date").alias("first_issue"), F.max("issue_date").alias("last_issue"),
        *[F.count_if(F.col("role") == role).alias(f"as_{role}") for role in PARTIES])
    usual = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("n")).alias("n"), "name")))
    return named.groupBy("inn").agg(
        usual["name"].alias("name"), F.count("name").alias("names"), *[F.sum(f"as_{role}").alias(f"as_{role}") for role in PARTIES],
        F.min("first_issue").alias("first_issue"), F.max("last_issue").alias("last_issue"))


def source_conflicts(picked: DataFrame) -> DataFrame:
    """Where the two sources of a datamart field both give a value, and not the same: id, field, first_value, second_value.

    `picked` holds the texts behind the datamart (`pick_wide`). Numbers of guarantees are compared as text, amounts and dates by value.
    """
    sources = {"guarantee_number": ("guarantee_number", "number", collapse_whitespace), "sum": ("sum_summary", "sum_lower", parse_amount),
               "end_date": ("end_date", "end_date_fallback", parse_date)}
    conflicts = [F.when((collapse_whitespace(first) != "") & (collapse_whitespace(second) != "") & (read(first) != read(second)),
                        F.struct(F.lit(field).alias("field"), collapse_whitespace(first).alias("first_value"),
                                 collapse_whitespace(second).alias("second_value")))
                 for field, (first, second, read) in sources.items()]
    return picked.select("id", F.inline(F.array_compact(F.array(*conflicts))))
