"""Coverage, changes, store and history checks, and exposure, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections import defaultdict

import pytest

from bgmart import schemas
from bgmart.operators import monitoring as M
from bgmart.plans import monitoring as jobs
from bgmart.sources.tables import read_table


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def attribute(run, id, value, field="amount", section="terms", ordinal=1):
    return dict(run_id=run, id=id, section=section, field_name=field, field_value=value, ordinal=ordinal)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_coverage_lists_absent_fields_with_zeros(spark):
    attributes = table(spark, schemas.ATTRIBUTES, [
        attribute(1, 1, "5"), attribute(1, 1, "5"), attribute(1, 2, "  "), attribute(1, 3, "x", "number"),
        attribute(2, 1, "x", "number"), attribute(2, 1, "x", "name", "bank")])
    assert rows(M.attribute_coverage(attributes).where("section = 'terms'")) == [
        (1, "terms", "amount", 3, 2, 1, pytest.approx(100 / 3)), (1, "terms", "number", 3, 1, 1, pytest.approx(100 / 3)),
        (2, "terms", "amount", 1, 0, 0, 0.0), (2, "terms", "number", 1, 1, 1, 100.0)]
    assert rows(M.attribute_coverage(attributes).where("section = 'bank' and run_id = 1")) == [(1, "bank", "name", 0, 0, 0, None)]


def test_changes_skip_runs_without_the_section(spark):
    attributes = table(spark, schemas.ATTRIBUTES, [
        attribute(1, 1, "100"), attribute(2, 1, "A", "name", "bank"), attribute(3, 1, "120"), attribute(3, 1, " 120"),
        attribute(4, 1, " ")])
    assert rows(M.field_changes(attributes)) == [
        (1, 1, 3, "terms", "amount", "100", "removed"), (1, 1, 3, "terms", "amount", "120", "added"),
        (1, 3, 4, "terms", "amount", "120", "removed")]


def test_changes_equal_a_comparison_of_sets(spark, data_dir):
    attributes = read_table(spark, os.path.join(data_dir, "odd"), "attributes")
    seen = defaultdict(lambda: defaultdict(set))
    for r in attributes.collect():
        values = seen[r["id"], r["section"]][r["run_id"]]
        if (value := " ".join((r["field_value"] or "").split())):
            values.add((r["field_name"], value))
    expected = []
    for (id, section), runs in seen.items():
        order = sorted(runs)
        for before, after in zip(order, order[1:]):
            expected += [(id, before, after, section, *v, "added") for v in runs[after] - runs[before]]
            expected += [(id, before, after, section, *v, "removed") for v in runs[before] - runs[after]]
    assert expected and rows(M.field_changes(attributes)) == sorted(expected)


def test_store_is_judged_by_the_newest_claims(spark):
    digest = hashlib.sha256(b"abc").hexdigest()
    claims = [(1, "sound", "0"), (2, "sound", digest.upper()), (1, "damaged", digest), (2, "damaged", "0"),
              (1, "blank", ""), (1, "lost", digest), (1, "hollow", digest)]
    files = table(spark, schemas.FILES, [dict(run_id=run, id=1, file_index=k, stored_path=f"attachments/{name}", sha256=sha)
                                         for k, (run, name, sha) in enumerate(claims)] + [dict(run_id=3, id=1, stored_path="")])
    stored = {name: b"abc" for name in ("sound", "damaged", "blank", "_incoming/part")} | {"hollow": b""}
    blobs = table(spark, schemas.BLOBS, [dict(path=f"file:/x/attachments/{n}", length=len(c), content=c) for n, c in stored.items()])
    assert rows(M.reconcile_store(files, blobs).select("file", "state", "size_bytes").fillna(0)) == [
        ("_incoming/part", "unclaimed", 3), ("blank", "unverified", 3), ("damaged", "damaged", 3),
        ("hollow", "missing", 0), ("lost", "missing", 0), ("sound", "sound", 3)]


def test_history_is_parted_into_clean_rows_and_quarantine(spark, tmp_path):
    guarantee = dict(run_id=1, id=1, status="OK", warnings=[])
    data = {
        "guarantees": table(spark, schemas.GUARANTEES, [
            guarantee, guarantee | {"warnings": None}, guarantee | {"id": 2}, guarantee | {"id": 2, "error": "x"},
            guarantee | {"id": 3, "status": "ok"}]),
        "attributes": table(spark, schemas.ATTRIBUTES, [attribute(1, 1, "a"), attribute(1, 1, "a"), attribute(2, 1, "a")]),
        "guarantee_files": table(spark, schemas.FILES, [
            dict(run_id=1, id=1, file_index=k, download_status=s) for k, s in ((1, "DOWNLOADED"), (1, "FAILED"), (2, "DOWNLOADED"))]),
    }
    for name, df in data.items():
        df.write.parquet(f"{tmp_path}/in/{name}.parquet")
    found = {(t, p): n for t, p, n in rows(jobs.validate_history(spark, f"{tmp_path}/in", f"{tmp_path}/out"))}
    assert found == {
        ("guarantees", "repeated"): 1, ("guarantees", "conflicting"): 2, ("guarantees", "unknown_status"): 1,
        ("attributes", "repeated"): 1, ("attributes", "conflicting"): 0, ("attributes", "orphaned"): 1,
        ("guarantee_files", "repeated"): 0, ("guarantee_files", "conflicting"): 2,
        ("guarantee_files", "orphaned"): 0, ("guarantee_files", "unknown_status"): 1}
    kept = {n: (spark.read.parquet(f"{tmp_path}/out/clean/{n}").count(), spark.read.parquet(f"{tmp_path}/out/quarantine/{n}").count())
            for n in data}
    assert kept == {"guarantees": (1, 3), "attributes": (1, 1), "guarantee_files": (1, 2)}


def test_exposure_counts_month_ends_between_start_and_end(spark):
    day = dt.date
    wide = spark.createDataFrame([
        ("1", day(2020, 1, 31), day(2020, 3, 30), 5.0, "643"), ("1", day(2020, 2, 1), day(2020, 2, 29), 7.0, "643"),
        ("1", day(2020, 2, 3), day(2020, 2, 28), 1.0, None), ("1", day(2020, 2, 29), day(2020, 2, 29), 2.0, None),
        ("1", day(2020, 5, 1), day(2020, 4, 1), 1.0, None), (None, day(2020, 1, 1), day(2020, 4, 1), 1.0, None)],
        "bank_inn string, start_date date, end_date date, sum double, currency_from_value string")
    assert {tuple(r) for r in M.bank_exposure(wide).collect()} == {
        (day(2020, 1, 31), "1", "643", 1, 5.0), (day(2020, 2, 29), "1", "643", 2, 12.0), (day(2020, 2, 29), "1", None, 1, 2.0)}
