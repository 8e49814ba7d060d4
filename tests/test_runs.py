"""Runs whose tables become visible together (all rows are made up for the test)."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from bgmart import schemas
from bgmart.plans import collection
from bgmart.session import scratch_dir
from bgmart.sources.runs import RUN_TABLES, RunWriter, commits, read_run_table
from bgmart.sources.tables import read_table


@pytest.fixture
def out(spark):
    return scratch_dir(spark, "test-commits")


def table(spark, name, ids):
    schema = {"guarantees": schemas.GUARANTEES, "attributes": schemas.ATTRIBUTES, "guarantee_files": schemas.FILES}[name]
    return spark.createDataFrame([tuple(k if f.name == "id" else None for f in schema) for k in ids], schema)


def ids(spark, out, run_id=None):
    return {name: sorted((r["run_id"], r["id"]) for r in read_run_table(spark, out, name, run_id).collect()) for name in RUN_TABLES}


def test_a_job_that_stops_between_tables_shows_nothing(spark, out):
    first = RunWriter(spark, out, 1)
    first.write("attributes", table(spark, "attributes", [1, 2]))
    assert ids(spark, out) == {name: [] for name in RUN_TABLES}
    first.write("guarantees", table(spark, "guarantees", [1]))
    first.commit()
    second = RunWriter(spark, out, 2)
    second.write("attributes", table(spark, "attributes", [3]))  # and stops here
    assert ids(spark, out) == {"attributes": [(1, 1), (1, 2)], "guarantee_files": [], "guarantees": [(1, 1)]}


def test_runs_without_commits_are_read_but_not_hidden(spark, out):
    table(spark, "guarantees", [1, 2]).fillna({"run_id": 3}).write.partitionBy("run_id").parquet(f"{out}/guarantees")
    assert ids(spark, out, 3)["guarantees"] == [(3, 1), (3, 2)]
    with pytest.raises(FileExistsError):
        RunWriter(spark, out, 4)


def test_a_replay_replaces_all_tables_at_once(spark, out):
    for rows in ({name: [1, 2] for name in RUN_TABLES}, {"guarantees": [2], "attributes": []}):
        run = RunWriter(spark, out, 5)
        for name, found in rows.items():
            run.write(name, table(spark, name, found))
        if commits(spark, out):
            assert ids(spark, out, 5) == {name: [(5, 1), (5, 2)] for name in RUN_TABLES}  # until the commit
        run.commit()
    assert ids(spark, out) == {"attributes": [], "guarantee_files": [], "guarantees": [(5, 2)]}
    assert commits(spark, out)[5].number == 2


def test_replaying_an_ingest_without_pages_leaves_no_attributes(spark, data_dir, out):
    root = os.path.join(data_dir, "sf0.001")
    landing, responses, blobs = (read_table(spark, root, n) for n in ("landing_pages", "download_responses", "attachment_blobs"))
    collection.ingest(spark, landing, responses, blobs, out, 5)
    assert all(ids(spark, out, 5).values())
    empty = spark.createDataFrame([(1, 77, "", "", dt.datetime(2024, 1, 1), "OK")], schemas.LANDING)
    found = collection.ingest(spark, empty, responses, blobs, out, 5).collect()
    assert [(r["id"], r["status"]) for r in found] == [(77, "ERROR")]
    assert ids(spark, out) == {"attributes": [], "guarantee_files": [], "guarantees": [(5, 77)]}
