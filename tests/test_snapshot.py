"""File audits when most rows share one path or hash, and texts that depend on the session."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from bgmart import schemas
from bgmart.functions.text import normalize_legal_form
from bgmart.functions.values import parse_local_timestamp
from bgmart.operators import snapshot as SN
from bgmart.operators.profiling import dataset_overview
from bgmart.session import checkpoint_root


@pytest.fixture(scope="module")
def manifest(spark):
    rows = spark.range(1, 201).select(
        F.lit(1).cast("long").alias("run_id"), "id", F.lit(1).alias("file_index"),
        F.when(F.col("id") <= 180, "").otherwise(F.concat(F.lit("attachments/"), "id")).alias("stored_path"),
        F.when(F.col("id") <= 180, "form").otherwise(F.col("id").cast("string")).alias("sha256"))
    files = rows.select(*[F.col(f.name).cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in schemas.FILES.fields])
    guarantees = spark.range(1, 201).select(F.lit(1).cast("long").alias("run_id"), "id", F.lit("OK").alias("status"),
                                            F.lit(dt.datetime(2024, 1, 1)).alias("fetched_at"))
    return files, guarantees


def test_audits_with_most_rows_on_one_key(spark, manifest):
    files, guarantees = manifest
    store = spark.createDataFrame([(str(k), 7) for k in range(191, 201)], "rel_path string, size long")
    stats = SN.attach_file_stats(files, guarantees, store)
    assert stats.count() == 200 and stats.where("file_exists").count() == 10
    assert SN.missing_files(files, guarantees, store).count() == 190
    found = SN.duplicate_files(files, guarantees)
    assert found.count() == 180 and {r["copies"] for r in found.collect()} == {180}


def test_publication_time_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session in ("UTC", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", session)
            row = spark.createDataFrame([("01.06.2014 12:00",)], "t string").select(
                F.unix_timestamp(parse_local_timestamp("t"))).first()
            assert row[0] == dt.datetime(2014, 6, 1, 8, tzinfo=dt.timezone.utc).timestamp()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_legal_form_keeps_all_text_before_its_final_group(spark):
    texts = {"A (B (75104)": "A (B (75104)", "Agency(75104)": "Agency (75104)", "A (b)(1)": "A (b) (1)", "A (b": "A (b"}
    rows = spark.createDataFrame(list(texts.items()), "t string, want string")
    assert all(r[0] == r[1] for r in rows.select(normalize_legal_form("t"), "want").collect())


def test_overview_of_an_empty_datamart(spark):
    empty = spark.createDataFrame([], "id long, bank_name string, _size_bytes long")
    found = {r["metric"]: r["value"] for r in dataset_overview(empty).collect()}
    assert found["rows"] == 0 and found["mean_missing_pct"] is None


def test_a_cluster_has_to_name_a_shared_folder():
    conf = SimpleNamespace(get=lambda *_: None)
    context = SimpleNamespace(master="spark://host:7077", getConf=lambda: conf, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context))
