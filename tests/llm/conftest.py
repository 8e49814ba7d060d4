"""Rows that every corpus operator has to take: odd texts, repeated rows and columns with clashing names."""

from __future__ import annotations

import pytest

ODD_TEXTS = [None, "", "   \n\t", "word", "%%% 123", "\U0001d518\U0001f600", "a b c d e " * 3000, "x" * 50_000]


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(k, text, None if k % 2 else "en", "low", "high") for k, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "word", "en", None, None)],
                                 "doc_id long, text string, lang string, component string, id string")
