"""File choice, label priority and latest-version rules on hand-built manifests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bgmart.operators import datamart as DM
from bgmart.operators import snapshot as SN

STATS = "id long, run_id long, file_index int, document_index int, stored_filename string, stored_path string, " \
        "sha256 string, size_bytes long, file_exists boolean"


def choose(spark, current, files):
    rows = [(1, 1, fi, di, f"{fi}", f"a/{fi}", h or "", size, True) for fi, di, h, size in files]
    stats = spark.createDataFrame(rows, STATS)
    meta = spark.createDataFrame([(1, d, None, "Действующая" if d in current else "Недействующая", None)
                                  for d in (1, 2)], "id long, document_index int, published string, redaction string, number string")
    out = DM.choose_file(stats, meta).collect()
    return [r["file_index"] for r in out]


@pytest.mark.parametrize("current, files, chosen", [
    ({2}, [(1, 1, "A", 10), (2, 2, "B", 99)], [2]),
    ({3}, [(1, 1, "A", 50), (2, 2, "B", 20)], [2]),
    (set(), [(1, 1, "A", 50), (2, 1, None, 5)], [1]),
    (set(), [(1, 1, "A", 50), (2, 1, "B", 40), (3, 1, None, 5)], [3]),
    ({2}, [(1, 1, "B", 1), (2, 2, "A", 50), (3, 2, None, 5)], [2]),
    (set(), [(1, 1, None, 9), (2, 1, None, 4)], [2]),
    (set(), [(1, 1, "A", 7), (2, 1, "A", 7)], [1]),
    (set(), [(1, 1, "A", None), (2, 1, "B", 900)], [2]),
])
def test_choose_file_stages(spark, current, files, chosen):
    assert choose(spark, current, files) == chosen


def test_present_empty_label_beats_filled_alternative(spark):
    attrs = spark.createDataFrame(
        [(1, 1, "S", "short", None, None, None, 2), (1, 1, "S", "full", "Full name", None, None, 1)],
        "id long, run_id long, section string, field_name string, field_value string, document_index int, "
        "document_number string, ordinal int")
    picked = DM.pick_attributes(attrs, "S", ["short", "full"]).first()
    assert picked["label"] == "short" and picked["value"] is None


def test_later_failure_hides_earlier_success(spark):
    g = spark.createDataFrame(
        [(9, 1, "OK", None), (10, 1, "ERROR", None), (10, 1, "ERROR", None)],
        "run_id long, id long, status string, error string").withColumn("fetched_at", F.current_timestamp())
    latest = SN.latest_per_id(g).collect()
    assert [(r["run_id"], r["status"]) for r in latest] == [(10, "ERROR")]
    files = spark.createDataFrame([(9, 1, 1, "attachments/1/1_1.pdf", "A", "DOWNLOADED")],
                                  "run_id long, id long, file_index int, stored_path string, sha256 string, download_status string")
    assert SN.latest_files(files, g).count() == 0
