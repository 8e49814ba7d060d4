"""Conflicts between sources, the packed store and the hourly watch (all rows are made up for the test)."""

from __future__ import annotations

import datetime as dt
import os

from bgmart import schemas
from bgmart.operators.monitoring import source_conflicts
from bgmart.session import scratch_dir
from bgmart.sources.packed import pack_store, restore
from bgmart.sources.tables import read_table
from bgmart.streaming.watch import WATCH_FETCHES_SQL, count_fetches, watch_fetches
from tests.compare import assert_same, duck


def test_sources_conflict_by_value(spark):
    rows = [(1, "G 1", "G  1 ", "1 000 ₽", "1 000,00 (ОКВ 643)", "01.02.2020", "1.2.2020"),
            (2, "G1", "g1", "1 000 ₽", " 1 000,50  (ОКВ 643)", "01.02.2020", "2020-02-02"),
            (3, None, "G1", " ", "5", "31.02.2020", "01.03.2020"), (4, "G1", "", "x", "5", None, None)]
    df = spark.createDataFrame(rows, "id long, guarantee_number string, number string, sum_summary string, sum_lower string, "
                                     "end_date string, end_date_fallback string")
    assert sorted(map(tuple, source_conflicts(df).collect())) == [
        (2, "end_date", "01.02.2020", "2020-02-02"), (2, "guarantee_number", "G1", "g1"), (2, "sum", "1 000 ₽", "1 000,50 (ОКВ 643)")]


def test_packed_files_are_restored(spark, data_dir):
    blobs, out = read_table(spark, os.path.join(data_dir, "sf0.001"), "attachment_blobs"), scratch_dir(spark, "test-packed")
    contents = pack_store(blobs, out)
    stored = blobs.where("length(content) > 0").select("path", "content")
    restored = restore(spark, out)
    assert restored.count() == stored.count() and restored.exceptAll(stored).isEmpty()
    assert spark.read.parquet(f"{out}/contents").count() == contents.count() < stored.count()
    assert pack_store(blobs.limit(0), scratch_dir(spark, "test-packed")).count() == 0


def test_hours_survive_stops_and_late_files(spark, data_dir):
    source, out, checkpoint = (scratch_dir(spark, f"test-watch-{k}") for k in range(3))
    hour, page = dt.datetime(2024, 5, 1, 10, 30), "<html></html>"
    waves = [[(1, 1, page, None, hour, "OK"), (2, 1, "", None, hour, "OK")], [(3, 2, None, None, hour, "TIMEOUT")],
             [(4, 2, page, None, hour - dt.timedelta(days=90), "ERROR"), (5, 3, page, None, hour + dt.timedelta(hours=1), "OK")]]
    for wave in waves:
        spark.createDataFrame(wave, schemas.LANDING).coalesce(1).write.mode("append").parquet(source)
        for _ in range(2):  # a call without new files changes nothing
            found = watch_fetches(spark, source, out, checkpoint, max_files_per_trigger=1)
    assert sorted(tuple(r)[1:] for r in found.collect()) == [(1, 0, 0, 0, 0, 1), (1, 0, 1, 0, 0, 0), (3, 1, 0, 1, 0, 1)]
    root = os.path.join(data_dir, "sf0.01")
    assert_same(count_fetches(read_table(spark, root, "landing_pages")), duck(root), WATCH_FETCHES_SQL)
