"""Value cleaning on hand-worked inputs, including odd ones (NBSP, 'nan', invalid dates)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bgmart.functions import text as TX
from bgmart.functions import values as V


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw, expected", [
    ("North (A) (77)", "North (A)"), ("(77)", None), ("  г.\xa0Донил  (62558365) ", "г. Донил"), ("nan", None),
])
def test_strip_trailing_code(spark, raw, expected):
    assert one(spark, TX.strip_trailing_code, raw) == expected


@pytest.mark.parametrize("raw, expected", [
    ("Agency(75104)", "Agency (75104)"), ("Agency", "Agency"), ("Бюджетное  учреждение\xa0 (75203)", "Бюджетное учреждение (75203)"),
    ("", None), ("A (b(c)", "A (b (c)"),
])
def test_normalize_legal_form(spark, raw, expected):
    assert one(spark, TX.normalize_legal_form, raw) == expected


@pytest.mark.parametrize("raw, first, strip", [
    ("1 234 567,89 ₽", 1234567.89, 1234567.89),
    ("1 000 (ОКВ 643)", 1000.0, 1000643.0),
    ("1 234,50 руб.", 1234.5, None),
    ("1.234,50", None, None),
    ("", None, None),
    ("39\xa0359,60 ₽", 39359.6, 39359.6),
])
def test_parse_amount_modes(spark, raw, first, strip):
    assert one(spark, V.parse_amount, raw) == first
    assert one(spark, lambda c: V.parse_amount(c, "strip"), raw) == strip


@pytest.mark.parametrize("raw, expected", [
    ("1.2.2018 (МСК)", dt.date(2018, 2, 1)), ("31.02.2018", None), ("01.02.18", None),
    ("2018-02-01", dt.date(2018, 2, 1)), ("  29.06.2018\xa0 20:50\xa0 (МСК) ", dt.date(2018, 6, 29)), ("junk", None),
])
def test_parse_date(spark, raw, expected):
    assert one(spark, V.parse_date, raw) == expected


def test_parse_local_timestamp_uses_historical_moscow_offsets(spark):
    # The session runs in UTC, so collected timestamps read as UTC wall time.
    assert one(spark, V.parse_local_timestamp, "29.06.2018 20:50 (МСК+4)") == dt.datetime(2018, 6, 29, 17, 50)
    assert one(spark, V.parse_local_timestamp, "01.06.2014 12:00") == dt.datetime(2014, 6, 1, 8, 0)


def test_currency_fields(spark):
    assert one(spark, V.currency_symbol, "5 ₽") == "₽"
    assert one(spark, V.currency_symbol, "5 руб.") is None
    assert one(spark, V.currency_code, "5 (ОКВ 643)") == "643"
    assert one(spark, V.currency_name, "643") == "RUB"
    assert one(spark, V.currency_name, "840") is None


def test_normalize_text_is_idempotent(spark):
    raw = " a\xa0\xa0b\x1c\tc  d "
    once = one(spark, TX.normalize_text, raw)
    assert once == "a b c d"
    assert one(spark, TX.normalize_text, once) == once
    assert one(spark, TX.normalize_label, "ИНН: :") == "ИНН:"


@pytest.mark.parametrize("name, suffix, dotted, alnum, census, mime", [
    ("7_1.PDF", ".PDF", ".PDF", "pdf", "pdf", "application/pdf"),
    ("7_2", "", "", None, "(no_ext)", ""),
    ("x.sig", ".sig", ".sig", "sig", "sig", ""),
    ("x.docx", ".docx", ".docx", "docx", "docx",
     "application/vnd.openxmlformats-officedocument.wordprocessingml.document"),
])
def test_file_extension_styles(spark, name, suffix, dotted, alnum, census, mime):
    got = [one(spark, lambda c, s=s: TX.file_extension(c, s), name) for s in ("suffix", "dotted", "alnum", "census")]
    assert got == [suffix, dotted, alnum, census]
    assert one(spark, TX.mime_type, name) == mime


def test_warnings_json_round_trip(spark):
    df = spark.createDataFrame([(["Раздел 'x' not found", "b"],), (None,), ([],)], "w array<string>")
    out = [r[0] for r in df.select(TX.warnings_json("w")).collect()]
    assert out[1] == "[]" and out[2] == "[]"
    back = spark.createDataFrame([(out[0],)], "j string").select(F.from_json("j", "array<string>")).first()[0]
    assert back == ["Раздел 'x' not found", "b"]
