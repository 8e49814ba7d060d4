from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from bgmart.llm.spelling import _blocks, spelling_variants

LETTERS = "abcßÉ"


def one_edit(word):
    for k in range(len(word) + 1):
        yield word[:k] + word[k + 1:]
        for letter in LETTERS:
            yield word[:k] + letter + word[k:]
            yield word[:k] + letter + word[k + 1:]


def brute_force(texts):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for text in texts
                     for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted({v for v in one_edit(w) if v in counts and v != w}, key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= 2 * counts[w] else None for w, v in near.items()}

    def root(word):
        return word if form[word] is None else root(form[word])

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("part_letters", [16 * 8192, 100])
def test_variants_match_brute_force(spark, monkeypatch, part_letters):
    monkeypatch.setattr("bgmart.llm.spelling.PART_LETTERS", part_letters)  # small parts: large blocks are cut
    draw, texts = random.Random(part_letters), [None, "", "12 34", "aabbc AABBC Aabbc aabb'c"]
    for _ in range(1500):
        word = "".join(draw.choice(LETTERS[:draw.choice([2, 5])]) for _ in range(draw.randrange(4, 10)))
        texts.append(draw.choice([" ", "-", "1"]).join([draw.choice([word, word.upper() if word.isascii() else word])] * draw.choice([1, 2, 3, 4, 7, 15, 40])))
    found = spelling_variants(spark.createDataFrame([(x,) for x in texts], "text string")).collect()
    assert len(found) > 700 and any(r["root"] != (r["form"] or r["word"]) for r in found)
    assert {tuple(r) for r in found} == brute_force(texts) and len(found) == len(set(found))


def test_blocks_are_not_shuffled_to_find_the_large_ones(spark, monkeypatch):
    monkeypatch.setattr("bgmart.llm.spelling.PART_LETTERS", 100)
    same_half = spark.range(200).selectExpr("concat('aaaaa', lpad(conv(id, 10, 2), 8, '0')) as word", "id + 3 as n")
    words = same_half.union(spark.range(20_000).selectExpr("translate(sha2(string(id), 256), '0123456789', 'ghijklmnop')", "id + 3"))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")  # less than the blocks take, as in a large vocabulary
    try:
        blocks = _blocks(words)
        plan = blocks._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
        assert blocks.where("i != j").count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_odd_rows(spark, odd_documents):
    long = spark.createDataFrame([("x" * 49_999,)] * 3 + [("x" * 50_000,)] * 5, "text string")
    rows = spelling_variants(odd_documents.select("text").unionByName(long)).collect()
    assert sorted((len(r["word"]), len(r["form"] or ""), r["n"], r["n_near"]) for r in rows) == [(49_999, 50_000, 3, 1), (50_000, 0, 6, 1)]
    assert spelling_variants(odd_documents.limit(0)).count() == 0
