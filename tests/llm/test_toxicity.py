"""Toxic words in these tests are made-up syllables."""

from __future__ import annotations

import random

import numpy as np
import pytest

from bgmart.llm.toxicity import fit, score_toxicity, threshold


@pytest.fixture(scope="module")
def marked_texts():
    """Made-up texts of random words; toxic ones hold forms of three words that others lack."""
    draw, rows = random.Random(5), []
    for k in range(900):
        words = ["".join(draw.choice(["ba", "do", "ke", "li", "mu", "é"]) for _ in range(draw.randrange(1, 5))) for _ in range(draw.randrange(5, 150))]
        toxic = k % 6 == 0
        for _ in range(draw.randrange(2, 5) if toxic else 0):
            word = draw.choice(["zugrak", "zugrakot", "Vrotz", "vrotzim", "hükzan"])
            words.insert(draw.randrange(len(words)), draw.choice([word, word.upper(), f"{word}!!"]))
        rows.append((k, " ".join(words), int(toxic)))
    return rows


def test_held_out_texts_are_told_apart(spark, marked_texts):
    documents = spark.createDataFrame(marked_texts, "doc_id long, text string, toxic int")
    known = documents.where("doc_id % 5 != 0")
    # A third of the known texts has a label; the others may be toxic or not.
    found = score_toxicity(documents, known, known.where("doc_id % 3 = 0").select("doc_id", "toxic")).toPandas().set_index("doc_id")
    held_out = [(found.predicted[k], toxic) for k, _, toxic in marked_texts if k % 5 == 0]
    assert sum(p for p, toxic in held_out if toxic) >= 0.9 * sum(toxic for _, toxic in held_out)
    assert sum(p for p, toxic in held_out if not toxic) <= 1
    assert ((found.score >= 0.7) == (found.predicted == 1)).all() and found.score.between(0, 1).all()


def test_risk_never_falls_below_zero():
    """Features that only confirmed texts have, as copies learned by heart would, don't gain weight without end."""
    toxic = np.arange(400) < 100
    rows, places = np.arange(100), np.arange(100)
    weights, bias = fit(places, rows, toxic, 100, prior=0.25)
    share = np.logaddexp(0, bias) - 0.25 * np.logaddexp(0, weights + bias).mean()
    assert share > -0.1


def test_threshold_lies_between_the_classes():
    g = np.array([5.0, 4, 3, -2, 4.5, 1, -1, -5, -6])  # one confirmed text looks clean, one unlabelled text toxic
    assert threshold(g, np.arange(9) < 4) == 2


def test_odd_rows(spark, odd_documents, marked_texts):
    labels = spark.createDataFrame([(3, 1), (3, 1), (None, 1), (4, 0), (5, None)], "doc_id long, toxic int")
    assert score_toxicity(odd_documents, odd_documents, labels).count() == odd_documents.count()
    assert {r["score"] for r in score_toxicity(odd_documents, odd_documents, labels.where("toxic = 0")).collect()} == {0.0}
    assert score_toxicity(odd_documents.limit(0), odd_documents.limit(0), labels.limit(0)).count() == 0
    known = spark.createDataFrame(marked_texts, "doc_id long, text string, toxic int")
    scores = score_toxicity(odd_documents, known, known).collect()
    assert len(scores) == odd_documents.count() and all(r["predicted"] == 0 for r in scores)
