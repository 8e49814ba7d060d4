"""Outlier filters, histograms, capped buckets and top-N reports on hand-worked inputs."""

from __future__ import annotations

from bgmart.operators import curation as CU
from bgmart.operators import profiling as PR


def test_range_then_iqr_filter(spark):
    values = [-5, 10, 20, 30, 40, 50, 1000, 20000, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, duration_days int")
    ranged, range_report = CU.filter_range(df)
    assert range_report.first()["removed"] == 2
    kept, iqr_report = CU.filter_iqr(ranged)
    rep = iqr_report.first()
    assert (rep["lower"], rep["upper"], rep["removed"]) == (-15.0, 85.0, 1)
    assert sorted((r["duration_days"] is None, r["duration_days"]) for r in kept.collect()) == \
        [(False, 10), (False, 20), (False, 30), (False, 40), (False, 50), (True, None)]


def test_iqr_on_all_null_column_keeps_every_row(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id long, duration_days int")
    kept, _ = CU.filter_iqr(df)
    assert kept.count() == 2


def test_histogram_closes_last_bin_and_keeps_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "sum double")
    assert [r["count"] for r in PR.histogram(df, "sum", 2).collect()] == [1, 2]
    four = PR.histogram(spark.createDataFrame([(0.0,), (10.0,)], "sum double"), "sum", 4).collect()
    assert [r["count"] for r in four] == [1, 0, 0, 1]
    same = PR.histogram(spark.createDataFrame([(3.0,), (3.0,)], "sum double"), "sum", 2).collect()
    assert [(r["lo"], r["hi"], r["count"]) for r in same] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]


def test_capped_counts(spark):
    df = spark.createDataFrame([(v,) for v in [0, 1, 10, 11, 40, None]], "page_count int")
    out = {r["bucket"]: r["count"] for r in PR.capped_counts(df).collect()}
    assert out["1"] == 1 and out["10"] == 1 and out["10+"] == 2 and sum(out.values()) == 4 and len(out) == 11


def test_top_n_with_other_sums_to_non_null_rows(spark):
    df = spark.createDataFrame([(v,) for v in ["a"] * 3 + ["b"] * 2 + ["c", "d", None]], "bank string")
    out = [(r["rank"], r["label"], r["count"]) for r in PR.top_n_with_other(df, "bank", 2).collect()]
    assert out == [(1, "a", 3), (2, "b", 2), (3, "Other", 2)]


def test_sample_is_exact_size_and_repeatable_across_partitionings(spark):
    df = spark.range(0, 500)
    a = {r["id"] for r in PR.sample_at_most(df.repartition(3), 50).collect()}
    b = {r["id"] for r in PR.sample_at_most(df.repartition(7), 50).collect()}
    assert len(a) == 50 and a == b
    assert PR.sample_at_most(df, 1000).count() == 500


def test_approximate_quartiles_stay_within_their_rank_error(spark):
    import math

    # Skewed durations with a hot value held by a third of the rows, plus nulls.
    values = [30] * 2000 + [(i * 37) % 3650 for i in range(4000)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "duration_days int").repartition(6)
    accuracy = 200
    row = CU.approx_quartiles(df, accuracy=accuracy).collect()[0]
    xs = sorted(v for v in values if v is not None)
    n, slack = len(xs), math.ceil(len(xs) / accuracy) + 1
    for name, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
        target = int(p * n)
        assert xs[max(target - slack, 0)] <= row[name] <= xs[min(target + slack, n - 1)]
    iqr = row["q3"] - row["q1"]
    assert row["lower"] == row["q1"] - 1.5 * iqr and row["upper"] == row["q3"] + 1.5 * iqr


def test_filters_count_what_they_remove_in_one_pass(spark):
    from bgmart.session import materialize

    rows = [(k, k % 50) for k in range(500)] + [(1000, 9000), (1001, -1), (1002, 20_000), (1003, None)]
    df = spark.createDataFrame(rows, "id long, duration_days int").repartition(3)
    kept, range_report, iqr_report = CU.outlier_filtered(df)
    found, filters = CU.counted_filters(df)
    assert sorted(materialize(found, "test-filters").collect()) == sorted(kept.collect())
    expected = [(name, *map(float, report.first()[:2]), report.first()[2]) for name, report in (("range", range_report), ("iqr", iqr_report))]
    assert [each.report() for each in filters] == expected and [x[3] for x in expected] == [2, 1]
    empty, filters = CU.counted_filters(df.where("duration_days is null"))
    assert materialize(empty, "test-filters").count() == 1 and filters[1].report() == ("iqr", None, None, 0)
