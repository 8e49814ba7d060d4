"""Jobs whose work includes writing: the snapshot, the dataset with its filter report, the field catalogue."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bgmart.operators import curation as CU
from bgmart.operators import history as H
from bgmart.operators import snapshot as SN
from bgmart.plans import analysis as AN
from bgmart.plans import collection as CL
from bgmart.plans import consolidate as CO
from bgmart.session import scratch_dir
from bgmart.sources.store import store_index
from bgmart.sources.tables import read_table

ROOTS = ["sf0.001", "odd"]


def _csv(spark, path):
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)


@pytest.mark.parametrize("root_name", ROOTS)
def test_snapshot_exports_three_tables_as_csv(spark, data_dir, root_name):
    root = os.path.join(data_dir, root_name)
    out = scratch_dir(spark, "test-snapshot")
    latest = CO.snapshot_latest(spark, root, out)
    g = read_table(spark, root, "guarantees")
    assert latest.columns == SN.GUARANTEE_COLUMNS
    assert latest.count() == g.select("id").distinct().count()
    expected = SN.snapshot_tables(g, read_table(spark, root, "attributes"), read_table(spark, root, "guarantee_files"),
                                  store_index(read_table(spark, root, "attachment_blobs")))
    for name, table in zip(("guarantees_latest", "attributes_latest", "files_latest"), expected):
        assert _csv(spark, f"{out}/{name}.csv").count() == table.count()
    assert spark.read.parquet(f"{out}/guarantees_latest.parquet").count() == latest.count()
    files = _csv(spark, f"{out}/files_latest.csv")
    assert "file_exists" in files.columns
    assert files.filter(F.coalesce(F.col("stored_path"), F.lit("")) == "").filter("file_exists = 'true'").count() == 0
    warnings = _csv(spark, f"{out}/guarantees_latest.csv").select("warnings").collect()
    assert all(r["warnings"] is None or r["warnings"].startswith("[") for r in warnings)


@pytest.mark.parametrize("root_name", ROOTS)
def test_dataset_is_written_with_its_filter_report(spark, data_dir, root_name):
    root = os.path.join(data_dir, root_name)
    out = scratch_dir(spark, "test-dataset")
    written = AN.build_dataset(spark, root, out)
    assert written.count() == _csv(spark, f"{out}/dataset.csv").count()
    assert sorted(written.collect()) == sorted(AN.dataset(spark, root).collect())
    report = {r["filter"]: r for r in spark.read.parquet(f"{out}/filter_report").collect()}
    assert set(report) == {"range", "iqr"}
    assert (report["range"]["lower"], report["range"]["upper"]) == (0.0, 10000.0)
    feats = AN.features(spark, root)
    kept = CU.outlier_filtered(feats)[0]
    assert report["range"]["removed"] + report["iqr"]["removed"] == feats.count() - kept.count()


@pytest.mark.parametrize("root_name", ROOTS)
def test_field_catalogue_is_merged_run_by_run_and_written(spark, data_dir, root_name):
    root = os.path.join(data_dir, root_name)
    path = f"{scratch_dir(spark, 'test-catalogue')}/field_catalogue"
    a = read_table(spark, root, "attributes")
    got = {r["section"]: r["fields"] for r in CL.field_catalogue(spark, root, path).collect()}
    expected = {r["section"]: r["fields"] for r in H.field_catalogue(a).collect()}
    assert got == expected
    stored = spark.read.schema("section string, fields array<string>, run_id long").json(path)
    newest = a.agg(F.max("run_id")).first()[0]
    runs = {r["run_id"] for r in stored.select("run_id").distinct().collect()}
    assert newest in runs and runs <= {newest - 1, newest}


@pytest.mark.parametrize("root_name", ROOTS)
def test_exports_hold_the_datamart_dataset_and_snapshot(spark, data_dir, root_name):
    root = os.path.join(data_dir, root_name)
    rows = {(r["table_name"], r["format"]): r["rows"] for r in CL.export_table(spark, root).collect()}
    wide = CO.build_wide_table(spark, root).count()
    assert rows[("wide_analytical_latest", "csv")] == wide == rows[("wide_analytical_latest", "parquet")]
    assert rows[("dataset", "csv")] == AN.dataset(spark, root).count()
    g = read_table(spark, root, "guarantees")
    assert rows[("guarantees_latest", "csv")] == g.select("id").distinct().count()
