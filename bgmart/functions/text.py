"""Text cleaning of registry values, as native column expressions.

All functions take and return `Column`s, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bgmart import config

# Unicode white space (NBSP included) plus the separators U+001C..U+001F,
# which Python's str.split() also treats as white space.
WHITESPACE_RUN = r"(?U)[\s\x{1C}-\x{1F}]+"
TRAILING_GROUP = r"\s*\([^)]*\)\s*$"
FINAL_GROUP = r"^(.*?) *\(([^()]*)\)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_whitespace(c) -> Column:
    """Every white-space run to one space, then trimmed."""
    return F.trim(F.regexp_replace(_col(c), WHITESPACE_RUN, " "))


def normalize_text(c) -> Column:
    """Collapsed white space; the literal text 'nan' becomes null."""
    return F.nullif(collapse_whitespace(c), F.lit("nan"))


def normalize_label(c) -> Column:
    """Collapsed white space, trailing colons removed, trimmed again."""
    return F.trim(F.regexp_replace(collapse_whitespace(c), r":+$", ""))


def strip_trailing_code(c) -> Column:
    """Drops one final '(...)' group with its surrounding spaces; empty gives null."""
    return F.nullif(F.regexp_replace(normalize_text(c), TRAILING_GROUP, ""), F.lit(""))


def normalize_legal_form(c) -> Column:
    """Respaces a final '(code)' group as 'name (code)'; empty gives null.

    The group holds no parentheses itself; whatever stands before it is the name.
    """
    return F.nullif(F.regexp_replace(normalize_text(c), FINAL_GROUP, "$1 ($2)"), F.lit(""))


def blank_to_null(c) -> Column:
    """Null for values that are empty or white space only."""
    c = _col(c)
    return F.when(collapse_whitespace(c) != F.lit(""), c)


def file_suffix(c) -> Column:
    """Path-style suffix: from the last '.' when that dot is neither first nor last, else ''."""
    name = _col(c)
    return F.coalesce(F.nullif(F.regexp_extract(name, r"^.+(\.[^.]+)$", 1), F.lit("")), F.lit(""))


def file_extension(c, style: str = "census") -> Column:
    """Extension of a file name in one of four styles.

    suffix: text from the last '.' unless that dot starts the name, else ''.
    dotted: final '.' plus non-dot characters, case kept, else ''.
    alnum:  final ASCII letters and digits after a '.', lower-cased, else null.
    census: text after the last '.', lower-cased, else '(no_ext)'.
    """
    name = _col(c)
    if style == "suffix":
        return F.coalesce(F.nullif(F.regexp_extract(name, r"^.+(\.[^.]*)$", 1), F.lit("")), F.lit(""))
    if style == "dotted":
        return F.regexp_extract(name, r"(\.[^.]+)$", 1)
    if style == "alnum":
        return F.lower(F.nullif(F.regexp_extract(name, r"\.([A-Za-z0-9]+)$", 1), F.lit("")))
    if style == "census":
        return F.coalesce(
            F.lower(F.nullif(F.regexp_extract(name, r"\.([^.]+)$", 1), F.lit(""))), F.lit("(no_ext)")
        )
    raise ValueError(f"unknown extension style: {style}")


def mime_type(c) -> Column:
    """Registered MIME type of a file name's extension, case-insensitive; '' if unknown."""
    table = F.create_map(*[F.lit(x) for kv in config.MIME_TYPES.items() for x in kv])
    ext = F.lower(F.regexp_extract(_col(c), r"^.+(\.[^.]+)$", 1))
    return F.coalesce(F.try_element_at(table, ext), F.lit(""))


def record_url(id_col, template: str) -> Column:
    """A card URL from a '{id}' template and the decimal record id."""
    head, _, tail = template.partition("{id}")
    return F.concat(F.lit(head), _col(id_col).cast("string"), F.lit(tail))


def warnings_json(c) -> Column:
    """The warning list as JSON array text, non-ASCII kept; null gives '[]'."""
    c = _col(c)
    return F.coalesce(F.to_json(c), F.lit("[]"))


def store_relative_path(c) -> Column:
    """The part of a path after its first 'attachments/', or null without one."""
    return F.nullif(F.regexp_extract(_col(c), r"attachments/(.*)$", 1), F.lit(""))
