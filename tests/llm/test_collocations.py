from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from bgmart.llm.collocations import DENSE, KEY, TILE, TILES, Ranks, Symbols, collocations, count_pairs


def brute_force(rows, least, reported):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and f[p[i:j]] <= a}
        rows = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:reported], 1)]
    return sorted(found)


def made_up_texts(seed, n=60):
    draw = random.Random(seed)
    vocabulary = ["the", "New", "york", "TIMES", "of", "é", "ß", "a b", "x", "Ünit", "%", "über", "to", "be", "or", "not"]
    for _ in range(n):
        words = []
        for _ in range(draw.randrange(120)):
            words += draw.choice([["new", "York", "times", "of", "x"], ["to", "be", "or", "not"], [draw.choice(vocabulary)],
                                  [draw.choice(vocabulary)]])
            words.append(draw.choice([" ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", ""]))
        yield " ".join(words), draw.choice(["en", "en", "de", None])


@pytest.mark.parametrize("ranked", [1 << 20, 6])
def test_phrases_match_brute_force(spark, monkeypatch, ranked):
    monkeypatch.setattr("bgmart.llm.collocations.RANKED", ranked)  # rarer symbols pass through the filter
    rows = [*made_up_texts(ranked), (None, "en"), ("", None), ("one", "fr")]
    found = collocations(spark.createDataFrame(rows, "text string, lang string"), least=5, reported=40).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 5, 40)


def test_products_beyond_64_bits(spark):
    from pyspark.sql import functions as F

    from bgmart.llm.collocations import _weakest_cut

    n, total = 10**13 + 7, 10**14 + 3
    row = spark.createDataFrame([([n + 1, n], [n + 5, n], n, total)], "firsts array<long>, lasts array<long>, n long, total long")
    assert row.select(F.col("firsts"), _weakest_cut(2).alias("cut")).first()["cut"]["score"] == 1000 * n * total // ((n + 1) * (n + 5))


def test_tiles_and_sorted_pairs_agree():
    draw = np.random.default_rng(3)
    left, right = (np.concatenate([draw.integers(0, 40, 3 * DENSE), draw.integers(0, 2 * TILE * TILES, 5000)]) for _ in range(2))
    found = {(a, b): n for a, b, n in zip(*(x.tolist() for x in count_pairs(left, right)))}
    assert found == Counter(zip(left.tolist(), right.tolist()))


def test_ranks_of_keys():
    draw = np.random.default_rng(4)
    keys = draw.integers(0, 2**64, 5000, dtype=np.uint64, endpoint=False) | KEY
    rank, known = Ranks(Symbols(keys[:3000], None)).find(keys)
    assert rank.tolist() == [*range(3000), *[-1] * 2000] and known.tolist() == [True] * 3000 + [False] * 2000
    assert not Ranks(Symbols(keys[:0], None)).find(keys)[1].any()


def test_odd_rows(spark, odd_documents):
    found = collocations(odd_documents, least=100).collect()
    assert {r["phrase"] for r in found} == {"a b c d e", "b c d e a", "c d e a b", "d e a b c", "e a b c d"}
    assert collocations(odd_documents.limit(0)).count() == 0
