"""Delimited text: readers for the raw export layouts and text writers.

Raw exports have no header and no quoting. Lines are read with
``spark.read.text`` and split with column expressions, so a short or long
line is visible (and can be dropped, padded or rejected) instead of being
silently reshaped by a CSV parser.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingscope.functions.text import record_line, strip_blank
from ratingscope.sources.tables import BUSINESS_SCHEMA, MOVIE_SCHEMA, REVIEW_SCHEMA

RATING_TEXT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
])


def split_fields(line: str | Column, sep: str) -> Column:
    """Split on a literal separator, keeping empty trailing fields."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, re.escape(sep), -1)


def parse_fields(lines: DataFrame, sep: str, schema: T.StructType, exactly: int | None = None,
                 at_least: int | None = None, trim: bool = True,
                 on_malformed: str = "drop") -> DataFrame:
    """Pick fields by position from a ``value`` column and cast them.

    ``exactly`` / ``at_least`` state the accepted field counts. A line
    outside them is dropped (``on_malformed="drop"``), kept with missing
    fields null (``"null"``) or makes the job fail (``"fail"``). Fields past
    the schema are ignored, and an empty field is null. Casts use ``try_cast``: an unreadable number
    becomes null instead of failing the job.
    """
    parts = split_fields("value", sep)
    n = F.size(parts)
    ok = F.lit(True)
    if exactly is not None:
        ok = ok & (n == exactly)
    if at_least is not None:
        ok = ok & (n >= at_least)
    staged = lines.select(parts.alias("__parts"), ok.alias("__ok"))
    if on_malformed == "drop":
        staged = staged.where("__ok")
    elif on_malformed == "fail":
        staged = staged.select("__parts", F.when(F.col("__ok"), True).otherwise(
            F.raise_error(F.lit("malformed line"))).alias("__ok"))
    elif on_malformed != "null":
        raise ValueError(f"unknown on_malformed: {on_malformed}")
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.get(F.col("__parts"), i)
        if trim:
            raw = strip_blank(raw)
        raw = F.nullif(raw, F.lit(""))
        cols.append(raw.try_cast(field.dataType).alias(field.name))
    return staged.select(*cols)


def read_business(spark: SparkSession, path: str, on_malformed: str = "null") -> DataFrame:
    """Caret-delimited business records ``id^address^categories``."""
    return parse_fields(spark.read.text(path), "^", BUSINESS_SCHEMA, at_least=1, trim=False,
                        on_malformed=on_malformed)


def read_reviews(spark: SparkSession, path: str, on_malformed: str = "drop") -> DataFrame:
    """Caret-delimited reviews with exactly four fields."""
    return parse_fields(spark.read.text(path), "^", REVIEW_SCHEMA, exactly=4,
                        on_malformed=on_malformed)


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """``movie_id::title::genres`` lines."""
    return parse_fields(spark.read.text(path), "::", MOVIE_SCHEMA, exactly=3)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """``user::movie::rating[::...]`` lines; fields after the third are ignored."""
    return parse_fields(spark.read.text(path), "::", RATING_TEXT_SCHEMA, at_least=3)


def read_item_vectors(spark: SparkSession, path: str, long: bool = False) -> DataFrame:
    """Space-separated ``movie_id cell cell ...`` lines as (movie_id, cells).

    With ``long``, one row per cell instead: (movie_id, position, value),
    positions counted from 0 and every cell kept, unrated zeros included.
    """
    parts = F.split(F.trim(F.col("value")), " +")
    wide = (spark.read.text(path)
            .where(F.trim(F.col("value")) != "")
            .select(F.get(parts, 0).try_cast("bigint").alias("movie_id"),
                    F.transform(F.slice(parts, 2, F.size(parts) - 1),
                                lambda x: x.try_cast("double")).alias("cells")))
    if not long:
        return wide
    return wide.select("movie_id", F.posexplode("cells").alias("position", "value")).select(
        "movie_id", F.col("position").cast("bigint").alias("position"), "value")


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none") -> None:
    """Write a single string column as text part files, one row per line.

    The folder must not exist yet unless another ``mode`` is asked for. Readers
    of text files undo a ``compression`` such as gzip by themselves.
    """
    lines.write.mode(mode).text(path, compression=compression)


def write_delimited(df: DataFrame, path: str, sep: str, columns: Sequence[str] | None = None,
                    mode: str = "errorifexists") -> None:
    """Write rows as ``sep``-separated text, a null written as empty text."""
    cols = list(columns or df.columns)
    write_lines(df.select(record_line(cols, sep).alias("value")), path, mode)


def vector_line(id_column: str, vector_column: str) -> Column:
    """``id v1 v2 ...`` rendering of a dense vector row."""
    return F.concat_ws(" ", F.col(id_column).cast("string"),
                       F.array_join(F.transform(F.col(vector_column), lambda x: x.cast("string")), " "))
