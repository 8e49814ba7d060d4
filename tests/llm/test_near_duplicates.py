from __future__ import annotations

import random
import re

import numpy as np

from bgmart.llm.components import connected_components
from bgmart.llm.near_duplicates import keep_one_of_each, linked_pairs, near_duplicates, odd_sketch, signature
from bgmart.llm.words import mix


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    sets, parent = {k: shingles(t) for k, t in texts.items()}, {k: k for k in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((parent[a], parent[b]))
                parent = {k: low if v == high else v for k, v in parent.items()}
    return {k: (len(sets[k]), parent[k], parent[k] == k) for k in texts}


def test_components_match_brute_force(spark):
    draw, texts = random.Random(1), {}
    for group in range(25):
        base = [f"w{draw.randrange(400)}" for _ in range(draw.randrange(5, 90))]
        for _ in range(draw.choice([1, 2, 8])):
            words = [w.upper() if draw.random() < 0.1 else w for w in base]
            for _ in range(draw.randrange(4)):
                words[draw.randrange(len(words))] = f"v{draw.randrange(9999)}"
            texts[len(texts) * 3 + 1] = draw.choice([" ", "\n", " \t"]).join(words)
    texts |= {0: None, 2: "", 3: "one two", 5: "One\ntwo", 6: " "}
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == brute_force(texts)


def test_large_groups_are_cut_into_parts(spark, monkeypatch):
    monkeypatch.setattr("bgmart.llm.near_duplicates.PART_SHINGLES", 300)
    base = [f"w{k}" for k in range(60)]
    texts = {k: " ".join([*base, f"end{k}"]) for k in range(40)}
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["component_id"] for r in found} == {0} and len(found) == 40


def test_links_across_two_parts_only():
    sets = [np.unique(mix(np.arange(1, 101, dtype=np.uint64)))] * 3
    sketches = np.array([odd_sketch(signature(x)) for x in sets])
    assert linked_pairs(np.array([1, 2, 3]), sets, sketches, np.array([0, 0, 1])) == [(1, 3)] or linked_pairs(
        np.array([1, 2, 3]), sets, sketches, np.array([0, 0, 1])) == [(1, 3), (2, 3)]


def test_components_of_paths_and_stars(spark):
    edges = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(1, 30)] + [(5, 5), (200, 201), (201, 200)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(100, 141)} | {k: 1 for k in range(1, 30)} | {200: 200, 201: 200}


def test_odd_rows(spark, odd_documents):
    found = near_duplicates(odd_documents).collect()
    assert len(found) == odd_documents.count()
    assert all(r["kept"] == (r["doc_id"] is not None) for r in found)
    assert keep_one_of_each(odd_documents).columns == odd_documents.columns
    assert near_duplicates(odd_documents.limit(0)).count() == 0


def test_links_that_pass_every_centre_by(spark, monkeypatch):
    """Texts that change step by step link with their neighbours only, so most links lie outside any centre's reach."""
    monkeypatch.setattr("bgmart.llm.near_duplicates.PART_SHINGLES", 400)
    words = [f"w{k}" for k in range(700)]
    texts = {k * 7 % 101: " ".join(words[k * 6:k * 6 + 60]) for k in range(100)}  # overlaps of 54 words: 50 of 62 shingles
    texts |= {200 + k: " ".join([*words[:60], f"end{k}"]) for k in range(30)}
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == brute_force(texts)


def test_rows_that_repeat_an_id_are_one_document(spark):
    one, two = (" ".join(f"{x}{k}" for k in range(20)) for x in "vw")
    rows = [(3, one), (5, one), (5, two), (5, two), (8, two), (9, None), (9, one + " " + two)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(3, 3), (5, 3), (5, 3), (5, 3), (8, 3), (9, 9), (9, 9)]
