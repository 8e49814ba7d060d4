"""Retry counting, worklists and dense numbering on hand-built histories."""

from __future__ import annotations

import datetime as dt

import pytest

from bgmart.operators import history as H

G = "run_id long, id long, status string, fetched_at timestamp"


def history(spark, per_id):
    rows = []
    for rid, statuses in per_id.items():
        for run, status in enumerate(statuses, start=1):
            rows.append((run, rid, status, dt.datetime(2024, 1, run)))
    return spark.createDataFrame(rows, G)


@pytest.mark.parametrize("statuses, attempts", [
    (["ERROR"], 1), (["ERROR"] * 2, 2), (["ERROR"] * 3, None), (["ERROR"] * 4, 1),
    (["ERROR", "OK"], None), (["ERROR", "MISSING", "TIMEOUT"], 1), (["PARTIAL", "TIMEOUT"], 2),
])
def test_retry_attempts(spark, statuses, attempts):
    out = {r["id"]: r["attempts"] for r in H.retry_candidates(history(spark, {7: statuses}), 3).collect()}
    assert out.get(7) == attempts


def test_recollect_worklist_puts_retries_first(spark):
    g = history(spark, {3: ["ERROR"], 5: ["OK"], 8: ["TIMEOUT", "TIMEOUT"]})
    rows = H.recollect_worklist(spark, g, 1, 10, max_ids=4).orderBy("position").collect()
    assert [(r["id"], r["is_retry"], r["position"]) for r in rows] == [
        (3, True, 1), (8, True, 2), (1, False, 3), (2, False, 4), (4, False, 5), (6, False, 6)]


def test_explicit_worklist_keeps_first_position_of_duplicates(spark):
    retries = spark.createDataFrame([(4,)], "id long")
    rows = H.build_worklist(spark, retries, 3, ids=[9, 4, 2, 9, 7, 1]).orderBy("position").collect()
    assert [(r["id"], r["is_retry"]) for r in rows] == [(4, True), (9, False), (2, False), (7, False)]


def test_number_rows_is_dense_across_partitions(spark):
    df = spark.range(0, 1000).selectExpr("id * 7 % 1000 AS k")
    out = sorted(r["position"] for r in H.number_rows(df, ["k"], "position", partitions=5).collect())
    assert out == list(range(1, 1001))


def test_field_catalogue_merges_previous_and_sorts_by_code_point(spark):
    attrs = spark.createDataFrame([("S", "б"), ("S", "Б"), ("S", " "), (" ", "x"), ("S", "a")],
                                  "section string, field_name string")
    prev = spark.createDataFrame([("S", ["z"]), ("T", ["y"])], "section string, fields array<string>")
    out = {r["section"]: r["fields"] for r in H.field_catalogue(attrs, prev).collect()}
    assert out == {"S": ["a", "z", "Б", "б"], "T": ["y"]}


def test_missing_id_column_is_reported(spark):
    df = spark.createDataFrame([(1, "x")], "Run_Id long, name string")
    with pytest.raises(ValueError, match="id"):
        H.column_mapping(df, required=("id",))
    mapping = H.column_mapping(spark.createDataFrame([(1, 2)], "` ID ` long, `Run_Id ` long"), ("id", "run_id"))
    assert [m[2] for m in mapping] == ["id", "run_id"]


def test_exact_column_quantiles_match_linear_interpolation(spark):
    import numpy as np

    # A hot repeated value (a third of the rows), ties, nulls and a column with no values.
    a = [0.0] * 400 + [float(i % 97) for i in range(800)] + [None] * 30
    b = [float(i) * 1.5 for i in range(len(a) - 1)] + [None]
    rows = [(x, y, None) for x, y in zip(a, b)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(7)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    out = {r["column_name"]: r for r in H.exact_column_quantiles(df, ["a", "b", "c"], probs).collect()}
    for name, values in (("a", a), ("b", b)):
        kept = np.array([v for v in values if v is not None])
        for p in probs:
            got = out[name][f"q_{str(p).replace('.', '_')}"]
            assert got == pytest.approx(float(np.percentile(kept, p * 100)), abs=1e-9)
    assert all(out["c"][f"q_{str(p).replace('.', '_')}"] is None for p in probs)


def test_ranks_are_selected_without_sorting(spark, monkeypatch):
    """Very unequal values and long runs of ties, in many passes of few cuts."""
    import numpy as np

    monkeypatch.setattr(H, "FEW", 5)
    monkeypatch.setattr(H, "SPLITS", 4)
    draw = np.random.default_rng(3)
    values = np.concatenate([np.full(3000, 2.0), np.full(2000, 3.0), [2.25, 2.5, 2.75], 10 ** draw.uniform(-200, 200, 999), -draw.random(500)])
    df = spark.createDataFrame([(float(v),) for v in draw.permutation(values)] + [(None,), (float("nan"),)], "x double").repartition(5)
    probs = [0.0, 0.03, 0.1, 0.5, 0.7, 0.77, 0.9, 0.999, 1.0, 3500 / 6501]
    found = H.exact_quantiles(df, "x", probs).first()
    assert list(found) == pytest.approx(np.quantile(values, probs).tolist(), rel=1e-12)
    ordered, ranks = np.sort(values), {0, 499, 500, 3499, 3500, 3501, 5502, 5503, 6000, 6501}
    whole = H._count_ranges(df, [("x", -np.inf, np.inf)])
    assert H.select_ranks(df, {"x": ranks}, whole) == {("x", r): ordered[r] for r in ranks}


def test_exact_quantiles_of_one_value(spark):
    df = spark.createDataFrame([(5.0,), (None,)], "x double")
    row = H.exact_quantiles(df, "x", [0.25, 0.5]).collect()[0]
    assert (row["q_0_25"], row["q_0_5"]) == (5.0, 5.0)
