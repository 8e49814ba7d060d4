"""Several top lists and histograms in one pass, against brute force on hand-built rows."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bgmart.operators import profiling as PR


def brute_top(values, n, with_other):
    counts = Counter(v for v in values if v is not None)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    top = [(i + 1, label, c) for i, (label, c) in enumerate(ranked[:n])]
    rest = sum(c for _, c in ranked[n:])
    if with_other and rest > 0:
        top.append((len(top) + 1, "Other", rest))
    return top


def test_top_lists_match_brute_force(spark):
    # A hot label (a third of the rows), ties on count, nulls, and a list with fewer labels than n.
    a = ["hot"] * 60 + [f"a{i % 9}" for i in range(90)] + [None] * 30
    b = [None if i % 4 == 0 else f"b{i % 3}" for i in range(len(a))]
    rows = list(zip(a, b))
    df = spark.createDataFrame(rows, "a string, b string").repartition(5)
    specs = {"list_a": (4, True), "list_b": (5, True), "list_c": (3, False)}
    out = PR.top_lists(PR.label_rows(df, {"list_a": F.col("a"), "list_b": F.col("b"), "list_c": F.col("a")}), specs)
    got = {}
    for r in out.collect():
        got.setdefault(r["list_name"], []).append((r["rank"], r["label"], r["count"]))
    assert sorted(got["list_a"]) == brute_top(a, 4, True)
    assert sorted(got["list_b"]) == brute_top(b, 5, True)
    assert sorted(got["list_c"]) == brute_top(a, 3, False)


def brute_histogram(values, bins, log10):
    vals = [v for v in values if v is not None and (not log10 or v > 0)]
    vals = [math.log10(v) for v in vals] if log10 else vals
    if not vals:
        return []
    lo, hi = min(vals), max(vals)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    counts = Counter(min(max(int(math.floor((v - lo) / width)) + 1, 1), bins) for v in vals)
    return [(b, counts.get(b, 0)) for b in range(1, bins + 1)]


@pytest.mark.parametrize("bins", [1, 2, 7])
def test_histograms_match_brute_force(spark, bins):
    x = [0.0, 5.0, 10.0, None, 10.0, 2.5, -3.0, 7.25] * 3
    y = [4.0, None, 4.0, 4.0]
    rows = [(x[i], y[i % len(y)]) for i in range(len(x))]
    df = spark.createDataFrame(rows, "x double, y double").repartition(3)
    specs = {"x": ("x", bins, False), "x_log": ("x", bins, True), "y": ("y", bins, False)}
    out = PR.histograms(df, specs)
    got = {}
    for r in out.collect():
        got.setdefault(r["histogram"], []).append((r["bin"], r["count"]))
    ys = [rows[i][1] for i in range(len(rows))]
    assert sorted(got["x"]) == brute_histogram(x, bins, False)
    assert sorted(got["x_log"]) == brute_histogram(x, bins, True)
    assert sorted(got["y"]) == brute_histogram(ys, bins, False)


def test_histogram_of_zero_five_ten_in_two_bins(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "v double")
    assert [(r["bin"], r["count"]) for r in PR.histogram(df, "v", 2).collect()] == [(1, 1), (2, 2)]


def test_describe_columns_match_numpy(spark):
    import numpy as np

    from bgmart.plans.analysis import describe_columns

    # A repeated value, nulls, and a column with a single value.
    s = [1.0, 2.0, 2.0, 2.0, 10.0, None, 7.5, -4.0] * 4
    d = [float(i) if i % 3 else None for i in range(len(s))]
    one = [None] * (len(s) - 1) + [3.0]
    df = spark.createDataFrame(list(zip(s, d, one)), "sum double, duration_days double, file_size_mb double")
    out = {r["column_name"]: r for r in describe_columns(df.repartition(4)).collect()}
    for name, values in (("sum", s), ("duration_days", d), ("file_size_mb", one)):
        x = np.array([v for v in values if v is not None])
        r = out[name]
        assert r["count"] == len(x) and r["min"] == x.min() and r["max"] == x.max()
        assert r["mean"] == pytest.approx(x.mean())
        if len(x) > 1:
            assert r["std"] == pytest.approx(x.std(ddof=1))
        else:
            assert r["std"] is None
        for col, p in (("p25", 25), ("p50", 50), ("p75", 75)):
            assert r[col] == pytest.approx(float(np.percentile(x, p)))


def test_log_log_pairs_keep_positive_pairs_and_cap_the_sample(spark):
    rows = [(i, float(i % 50) * 10.0, (i % 7) / 4.0) for i in range(1, 401)]
    df = spark.createDataFrame(rows, "id long, sum double, file_size_mb double")
    positive = {i: (s, m) for i, s, m in rows if s > 0 and m > 0}
    everything = PR.log_log_pairs(df, n=len(positive) + 10).collect()
    assert {r["id"] for r in everything} == set(positive)
    for r in everything:
        s, m = positive[r["id"]]
        assert r["log_sum"] == pytest.approx(math.log10(s)) and r["log_size"] == pytest.approx(math.log10(m))
    capped = PR.log_log_pairs(df.repartition(5), n=40).collect()
    again = PR.log_log_pairs(df.repartition(2), n=40).collect()
    assert len(capped) == 40 and {r["id"] for r in capped} == {r["id"] for r in again} <= set(positive)
