"""Explicit schemas of the collection tables and of the derived datasets."""

from __future__ import annotations

from pyspark.sql import types as T

GUARANTEES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("general_url", T.StringType()),
        T.StructField("documents_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("warnings", T.ArrayType(T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)

ATTRIBUTES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("section", T.StringType()),
        T.StructField("field_name", T.StringType()),
        T.StructField("field_value", T.StringType()),
        T.StructField("document_index", T.IntegerType()),
        T.StructField("document_number", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
    ]
)

FILES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("file_index", T.IntegerType()),
        T.StructField("stored_filename", T.StringType()),
        T.StructField("stored_path", T.StringType()),
        T.StructField("original_filename", T.StringType()),
        T.StructField("download_url", T.StringType()),
        T.StructField("document_index", T.IntegerType()),
        T.StructField("document_number", T.StringType()),
        T.StructField("page_count", T.IntegerType()),
        T.StructField("mime_type", T.StringType()),
        T.StructField("download_status", T.StringType()),
        T.StructField("sha256", T.StringType()),
    ]
)

#: Which run each landed fetch went into.
FETCH_LOG = T.StructType([T.StructField(name, T.LongType()) for name in ("run_id", "fetch_id", "id")])

FETCH_HOURS = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("hour", T.TimestampType())] + [
    T.StructField(name, T.LongType()) for name in ("fetches", "timeouts", "errors", "empty", "missing", "usable")])

BLOBS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

LANDING = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("general_html", T.StringType()),
        T.StructField("documents_html", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("fetch_status", T.StringType()),
    ]
)

RESPONSES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("file_index", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("delivered_name", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("fetch_status", T.StringType()),
    ]
)

TABLES = {
    "guarantees": GUARANTEES,
    "attributes": ATTRIBUTES,
    "guarantee_files": FILES,
    "attachment_blobs": BLOBS,
    "landing_pages": LANDING,
    "download_responses": RESPONSES,
}

WIDE_COLUMNS = [
    ("id", "bigint"),
    ("run_id", "bigint"),
    ("bank_inn", "string"),
    ("bank_name", "string"),
    ("pcpl_inn", "string"),
    ("pcpl_name", "string"),
    ("pcpl_region", "string"),
    ("pcpl_city", "string"),
    ("pcpl_type", "string"),
    ("bene_inn", "string"),
    ("bene_name", "string"),
    ("bene_region", "string"),
    ("bene_city", "string"),
    ("bene_type", "string"),
    ("issue_date", "date"),
    ("start_date", "date"),
    ("end_date", "date"),
    ("sum_summary", "string"),
    ("sum_lower", "string"),
    ("currency_from_label", "string"),
    ("ikz", "string"),
    ("coverage_type", "string"),
    ("guarantee_number", "string"),
    ("published_time", "timestamp"),
    ("redaction_type", "string"),
    ("stored_filename", "string"),
    ("stored_path", "string"),
    ("sha256", "string"),
    ("currency_symbol", "string"),
    ("currency_from_value", "string"),
    ("sum", "double"),
]

#: The kept datamart: run_id names the refresh that wrote a row, version the run that its record was collected in.
_TYPES = {"bigint": T.LongType(), "string": T.StringType(), "date": T.DateType(), "timestamp": T.TimestampType(), "double": T.DoubleType()}
KEPT_DATAMART = T.StructType([T.StructField("run_id", T.LongType())] + [
    T.StructField("version" if name == "run_id" else name, _TYPES[kind]) for name, kind in WIDE_COLUMNS])
KEPT_IDS = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("id", T.LongType())])

DATASET_COLUMNS = [
    "id",
    "bank_inn",
    "bank_name",
    "pcpl_inn",
    "bene_inn",
    "issue_date",
    "start_date",
    "end_date",
    "sum",
    "currency",
    "ikz",
    "stored_filename",
    "stored_path",
]


def ddl(columns) -> str:
    """A DDL string for (name, type) pairs, for `spark.read.schema`."""
    return ", ".join(f"`{n}` {t}" for n, t in columns)
