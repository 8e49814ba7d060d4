"""Typed parsing of registry values: amounts, dates, Moscow times and currencies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bgmart.functions.text import _col, normalize_text

FIRST_NUMBER = r"-?\d[\d ]*(?:[.,]\d+)*"
DAY_FIRST_PATTERN = "d.M.yyyy[ H:mm[:ss]]"
CURRENCY_SYMBOL = r"([A-Za-zА-Яа-я₽$€]+)$"
CURRENCY_CODE = r"ОКВ\s*(\d+)"
REGISTRY_ZONE = "Europe/Moscow"


def parse_amount(c, mode: str = "first_number") -> Column:
    """Amount text to a double; null when nothing parses.

    first_number: the first number of the text (thousand separators are
    spaces, the decimal mark ',' or '.'), so a trailing currency code or
    'руб.' does not leak into the value.
    strip: every character but digits, ',', '.', '-' deleted, then commas read
    as points, as the registry's original analysis did.
    """
    v = normalize_text(c)
    if mode == "first_number":
        num = F.regexp_extract(v, FIRST_NUMBER, 0)
        text = F.translate(F.regexp_replace(num, " ", ""), ",", ".")
    elif mode == "strip":
        text = F.translate(F.regexp_replace(v, r"[^0-9,.\-]", ""), ",", ".")
    else:
        raise ValueError(f"unknown amount mode: {mode}")
    return text.try_cast("double")


def _date_text(c) -> Column:
    """Collapsed text with every '(...)' hint removed, trimmed."""
    return F.trim(F.regexp_replace(normalize_text(c), r"\(.*?\)", ""))


def _local_timestamp(v: Column) -> Column:
    """Day-first text with optional time, else ISO date; both patterns are strict."""
    return F.coalesce(F.try_to_timestamp(v, F.lit(DAY_FIRST_PATTERN)), F.try_to_timestamp(v, F.lit("yyyy-MM-dd")))


def parse_date(c) -> Column:
    """Day-first 'd.M.yyyy[ H:mm[:ss]]' or ISO 'yyyy-MM-dd' text to a date; else null."""
    return F.to_date(_local_timestamp(_date_text(c)))


def parse_local_timestamp(c, zone: str = REGISTRY_ZONE) -> Column:
    """As `parse_date` but keeps the time, read in `zone` with its historical rules, as an instant in any session time zone."""
    text = F.concat(_date_text(c), F.lit(f" {zone}"))
    return F.coalesce(*(F.try_to_timestamp(text, F.lit(f"{p} VV")) for p in (DAY_FIRST_PATTERN, "yyyy-MM-dd")))


def currency_symbol(summary) -> Column:
    """Final run of letters or a currency sign at the end of the summary amount."""
    return F.nullif(F.regexp_extract(normalize_text(summary), CURRENCY_SYMBOL, 1), F.lit(""))


def currency_code(lower) -> Column:
    """Digits after 'ОКВ' in the table amount, or null."""
    return F.nullif(F.regexp_extract(normalize_text(lower), CURRENCY_CODE, 1), F.lit(""))


def currency_name(code) -> Column:
    """'RUB' when the code is 643 numerically, else null."""
    return F.when(_col(code).try_cast("long") == F.lit(643), F.lit("RUB"))
