"""Quality, language and likelihood models, on made-up syllable languages."""

from __future__ import annotations

import random

import numpy as np
import pytest

from bgmart.llm import language, pseudo_likelihood, quality
from bgmart.llm.held import held

SYLLABLES = {"en": "the ing ed er and ou", "fr": "eau que é ment ai le", "de": "sch ung ver ein keit ü"}


def prose(lang, seed, words=120):
    draw = random.Random(f"{lang}{seed}")
    parts = SYLLABLES[lang].split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, prose(lang, k), lang) for k, lang in enumerate(["en", "fr", "de"] * 40)]
    noise = random.Random(3)
    rows += [(1000 + k, "".join(noise.choices("%$#@!zqxjk0", k=500)), "en") for k in range(10)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").cache()


def test_language_of_held_out_documents(documents):
    prosaic = documents.where("doc_id < 1000")
    found = language.identify_language(prosaic.where("doc_id >= 60"), prosaic.where("doc_id < 60"))
    joined = found.join(documents, "doc_id").collect()
    assert len(joined) == 60 and all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 for r in joined)


def test_languages_with_little_text_take_no_others(spark, documents):
    prosaic = documents.where("doc_id < 1000")
    known, asked = prosaic.where("doc_id < 60"), prosaic.where("doc_id >= 60")
    # Labels that hardly any text stands for: no letter, two letters, one sentence.
    stray = spark.createDataFrame([(-1, "12 345 678", "zxx"), (-2, "ok", "xx"), (-3, "Съешь же ещё этих мягких булок.", "ru")], documents.schema)
    before = {r["doc_id"]: r["lang_pred"] for r in language.identify_language(asked, known).collect()}
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify_language(asked.unionByName(stray), known.unionByName(stray)).collect()}
    assert {k: found[k] for k in before} == before and found[-1] == "und" and found[-3] == "ru"
    # Nor does a stray label keep texts that are in no language.
    noise = spark.createDataFrame([(3000, "".join(random.Random(5).choices("abcdefghijklmnopqrstuvwxyz ", k=800)), None)], documents.schema)
    kept = language.keep_identified_documents(prosaic.unionByName(noise), prosaic.unionByName(stray))
    assert {r["doc_id"] for r in kept.collect()} == set(range(120))


def test_copies_do_not_crowd_out_a_language(spark):
    copied = spark.range(3000).selectExpr(f"'{prose('en', 0, 400)}' as text", "'en' as lang")
    assert len(language.learn(copied)["en"]) > 1000


def test_texts_in_no_learned_language_are_dropped(spark, documents):
    # Made-up texts: random letters, and a language that nothing is labelled with.
    draw = random.Random(5)
    rows = spark.createDataFrame([(3000, "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=800)), None),
                                  (3001, "съешь же ещё этих мягких французских булок " * 9, None),
                                  (3002, prose("en", 600), None)], documents.schema)
    prosaic = documents.where("doc_id < 1000")
    kept = {r["doc_id"] for r in language.keep_identified_documents(prosaic.unionByName(rows), prosaic).collect()}
    assert kept == {*range(120), 3002}
    assert language.keep_identified_documents(rows, rows).count() == 3


def test_phrases_match_a_plain_parse():
    draw = np.random.default_rng(2)
    learned, text = draw.integers(1, 4, 60), draw.integers(1, 5, 200)
    known, phrases, at = "".join(map(str, learned)), 0, 0
    plain = "".join(map(str, text))
    while at < len(plain):
        size = 1
        while at + size < len(plain) and plain[at:at + size + 1] in known:
            size += 1
        phrases, at = phrases + 1, at + size
    found = language.count_phrases(language.parser_table(learned), text.astype(np.uint8), np.array([0]), np.array([200]))
    assert found[0] == phrases


def test_noise_is_rejected_and_prose_kept(spark, documents):
    labels = spark.createDataFrame([(k, 1, 0) for k in range(90)] + [(k, 0, 0) for k in range(1000, 1010)],
                                   "doc_id long, quality int, toxic int")
    found = quality.classify_quality(documents, labels).collect()
    assert {r["doc_id"] for r in found if not r["kept"]} == set(range(1000, 1010))
    assert quality.keep_good_documents(documents, labels).count() == 120


def test_insults_and_repeated_words_are_rejected_in_normal_prose(spark, documents):
    # Made-up texts: ordinary prose with a few insults in it, and one common word over and over.
    plain = prose("en", 500) + " " + prose("en", 501)
    rows = spark.createDataFrame([(2000, f"{plain} You disgusting worthless clown. {plain}", "en"), (2001, "the " * 200, "en"),
                                  (2002, plain, "en")], documents.schema)
    labels = spark.createDataFrame([(k, 1, 0) for k in range(90)], "doc_id long, quality int, toxic int")
    found = quality.classify_quality(documents.unionByName(rows), labels).where("doc_id >= 2000").collect()
    assert {r["doc_id"] for r in found if r["kept"]} == {2002}
    assert all(r["perplexity"] <= r["threshold"] for r in found)
    kept = quality.keep_good_documents(documents.unionByName(rows), labels).where("doc_id >= 2000").collect()
    assert [r["doc_id"] for r in kept] == [2002]


def test_the_model_learns_from_every_trusted_document(spark):
    # Made-up texts of letters that differ from document to document.
    many = spark.range(25_000).selectExpr("id as doc_id", "translate(sha1(string(id)), '0123456789', 'ghijklmnop') as text", "'en' as lang")
    labels = many.selectExpr("doc_id", "1 as quality", "0 as toxic")
    expected = {r["doc_id"]: r["perplexity"] for r in quality.score(many, quality.train(many)).collect()}
    found = {r["doc_id"]: r["perplexity"] for r in quality.classify_quality(many, labels).collect()}
    assert found == pytest.approx(expected, rel=1e-6)


def test_model_is_a_distribution(documents):
    table = np.exp(quality.train(documents).log_probabilities().astype(np.float64))
    assert np.allclose(table.reshape(-1, 64).sum(axis=1), 1, atol=1e-3)


def test_every_window_is_learned_from_by_its_count():
    draw = np.random.default_rng(1)
    codes, counts = np.arange(400_000, dtype=np.int32), draw.integers(1, 50, 400_000)
    seen, steps = np.zeros(len(codes)), 0
    for part, weights in pseudo_likelihood._steps(codes, counts, draw):
        np.add.at(seen, part, weights)
        steps += 1
        assert len(part) <= pseudo_likelihood.BATCH and 0.9 < weights.sum() < 1.1
    assert steps == 390 and np.allclose(seen / steps, counts / counts.sum(), rtol=1e-2)


def test_likelihood_prefers_what_it_learned(spark, documents):
    parameters = pseudo_likelihood.train(documents.where("doc_id between 20 and 999"), rounds=2)
    shuffled = "".join(random.Random(4).sample(prose("en", 0), len(prose("en", 0))))
    rows = spark.createDataFrame([(0, prose("en", 0)), (1, shuffled)], "doc_id long, text string")
    good, bad = (r["mean_log_likelihood"] for r in pseudo_likelihood.score_documents(rows, parameters).orderBy("doc_id").collect())
    assert good > bad + 0.5


def test_odd_rows(spark, odd_documents):
    labels = spark.createDataFrame([(3, 1, 0), (3, 1, None), (None, 1, 0)], "doc_id long, quality int, toxic int")
    n = odd_documents.count()
    found = language.identify_language(odd_documents, odd_documents).orderBy("doc_id").collect()
    assert len(found) == n and [r["lang_pred"] == "und" for r in found][1:6] == [True, True, True, False, False]
    assert {r["doc_id"] for r in found if r["lang_pred"] == "und"} == {0, 1, 2, 4}
    assert not any(r["kept"] for r in quality.classify_quality(odd_documents, labels).where("doc_id < 2").collect())
    assert pseudo_likelihood.score_documents(odd_documents).where("mean_log_likelihood is null").count() == 2
    empty = odd_documents.limit(0)
    assert language.identify_language(odd_documents, empty).where("lang_pred = 'und'").count() == n
    assert language.keep_identified_documents(odd_documents, odd_documents).columns == odd_documents.columns
    assert quality.classify_quality(empty, labels.limit(0)).count() == 0
    assert quality.keep_good_documents(odd_documents, labels.limit(0)).count() == n - 2
    assert pseudo_likelihood.score_documents(empty).count() == 0


def test_a_worker_holds_the_result_of_its_latest_source_only():
    first, second, made = [1], [1], []

    def make(source):
        made.append(source)
        return len(made)

    assert [held(x, make) for x in (first, first, second, second, first)] == [1, 1, 2, 2, 3]
