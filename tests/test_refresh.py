"""The kept datamart against a full rebuild."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bgmart.plans.consolidate import build_wide_table
from bgmart.plans.refresh import COMPARED, read_datamart, refresh_datamart
from bgmart.session import scratch_dir
from bgmart.sources.tables import read_table

TABLES = ("guarantees", "attributes", "guarantee_files")


def rows(df):
    return {r["id"]: r.asDict() for r in df.collect()}


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
def test_refreshes_equal_full_rebuilds(spark, data_dir, root_name):
    root, kept = os.path.join(data_dir, root_name), scratch_dir(spark, "test-refresh")
    history, blobs = [read_table(spark, root, n) for n in TABLES], read_table(spark, root, "attachment_blobs")
    runs = [r[0] for r in history[0].select("run_id").distinct().orderBy("run_id").collect()]
    assert len(runs) > 3
    before = {}
    for last in (runs[-4], runs[-2], runs[-1], runs[-1]):  # two runs at once, then one, then the same again
        changes = rows(refresh_datamart(spark, *[x.where(F.col("run_id") <= last) for x in history], blobs, kept))
        after = rows(read_datamart(spark, kept))
        if last == runs[-2]:
            before = after
    assert after == rows(build_wide_table(spark, root))
    expected = {}
    for k in before.keys() | after.keys():
        old, new = before.get(k), after.get(k)
        if old != new:
            expected[k] = {"id": k, "change": "added" if not old else "removed" if not new else "updated",
                           "previous_run_id": old and old["run_id"], "run_id": new and new["run_id"],
                           "changed_columns": [c for c in COMPARED if old[c] != new[c]] if old and new else None}
    assert changes == expected and {x["change"] for x in expected.values()} >= {"updated"}


def test_only_new_runs_are_read(spark, data_dir, monkeypatch):
    """The history's scan is limited to the runs since the last refresh."""
    from bgmart.operators import datamart as DM

    root, kept, seen = os.path.join(data_dir, "sf0.001"), scratch_dir(spark, "test-refresh"), []
    history, blobs = [read_table(spark, root, n) for n in TABLES], read_table(spark, root, "attachment_blobs")
    build = DM.build_wide_table

    def noted(guarantees, attributes, files, store):
        seen.append(attributes.select(F.min("run_id")).first()[0])
        seen.append(attributes._jdf.queryExecution().executedPlan().toString())
        return build(guarantees, attributes, files, store)

    monkeypatch.setattr(DM, "build_wide_table", noted)
    newest = history[0].agg(F.max("run_id")).first()[0]
    refresh_datamart(spark, *[x.where(F.col("run_id") < newest) for x in history], blobs, kept)
    refresh_datamart(spark, *history, blobs, kept)
    assert seen[2] == newest and f"GreaterThan(run_id,{newest - 1})" in seen[3]
