"""Text expressions: record lines, anchored regular expressions, rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def record_line(columns: list[str | Column], sep: str) -> Column:
    """Join fields with ``sep``, writing a null field as empty text.

    ``concat_ws`` alone skips nulls and would shift later fields, so each field
    is coalesced to the empty string first.
    """
    return F.concat_ws(sep, *[F.coalesce(col_of(c).cast("string"), F.lit("")) for c in columns])


def full_match(column: str | Column, pattern: str) -> Column:
    """Whole-string, case-sensitive regular-expression match.

    ``rlike`` searches; anchoring the pattern with ``\\A(?:...)\\z`` gives the
    match-the-whole-value semantics. A null value yields null, which fails a
    filter and also fails the filter's negation.
    """
    return col_of(column).rlike(r"\A(?:" + pattern + r")\z")


def decimal_text(column: str | Column) -> Column:
    """Render a double as the shortest decimal that reads back as the same value.

    Spark renders doubles with the shortest round-tripping digits and at least
    one fractional digit (``4.0``, ``3.6842105263157894``), which is the form
    reports use. Magnitudes outside [1e-3, 1e7) are written in E-notation.
    """
    return col_of(column).cast("string")


def strip_blank(column: str | Column) -> Column:
    """Remove leading and trailing spaces and tabs (``trim`` keeps tabs)."""
    return F.regexp_replace(col_of(column), r"^[ \t]+|[ \t]+$", "")
