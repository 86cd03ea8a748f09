"""Parsing of business addresses and category lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratingscope.functions.text import col_of

# An address ends with ", ST 12345" (US) or ", ST A1B 2C3" (Canada); the
# street, unit, neighbourhood and city before it are run together.
STATE_POSTAL_PATTERN = r", ([A-Z]{2}) ([0-9]{5}|[A-Z][0-9][A-Z] [0-9][A-Z][0-9])$"


def _trailing(address: str | Column) -> Column:
    return F.regexp_replace(col_of(address), " +$", "")


def state_code(address: str | Column) -> Column:
    """Two-letter state at the end of the address, or null when it has none."""
    found = F.regexp_extract(_trailing(address), STATE_POSTAL_PATTERN, 1)
    return F.when(found != "", found)


def postal_code(address: str | Column) -> Column:
    """Postal code at the end of the address, or null when it has none."""
    found = F.regexp_extract(_trailing(address), STATE_POSTAL_PATTERN, 2)
    return F.when(found != "", found)


def category_names(categories: str | Column) -> Column:
    """Array of category names from a ``List(a, b, ...)`` string.

    Names are trimmed of spaces and empty names are dropped; null, ``List()``
    and strings of any other form give an empty array.
    """
    c = col_of(categories)
    inner = F.regexp_extract(c, r"^List\((.*)\)$", 1)
    well_formed = c.rlike(r"^List\(.*\)$")
    names = F.transform(F.split(inner, ", "), lambda n: F.regexp_replace(n, "^ +| +$", ""))
    return F.when(well_formed, F.filter(names, lambda n: n != "")).otherwise(
        F.array().cast("array<string>"))


def title_year(title: str | Column) -> Column:
    """Release year from a title ending in ``(dddd)``, trailing spaces ignored."""
    found = F.regexp_extract(F.regexp_replace(col_of(title), " +$", ""), r"\(([0-9]{4})\)$", 1)
    return F.when(found != "", found.cast("int"))


def genre_names(genres: str | Column) -> Column:
    """Genres from a pipe-separated string; ``(no genres listed)`` means none."""
    g = col_of(genres)
    return F.when(g.isNull() | (g == "(no genres listed)"), F.array().cast("array<string>")) \
        .otherwise(F.split(g, r"\|"))
