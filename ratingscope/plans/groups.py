"""Cogroups of business records and reviews: nested bags and their flattening.

Bags are built only where they are the result. For the "first n groups"
jobs the n keys are chosen first (a bounded set, broadcast to both scans),
so only those keys' rows are shuffled and collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.functions.text import decimal_text, full_match
from ratingscope.operators.relational import cogroup
from ratingscope.plans.business_ranking import BUSINESS_COLUMNS
from ratingscope.plans.business_lookup import REVIEW_COLUMNS
from ratingscope.session import cut_lineage, step_dir
from ratingscope.sources import tables
from ratingscope.sources.text import write_delimited, write_lines


def first_keys(n: int, *frames: DataFrame, key: str = "business_id") -> DataFrame:
    """The ``n`` smallest distinct keys over several frames (binary order)."""
    ids = None
    for f in frames:
        part = f.select(key)
        ids = part if ids is None else ids.unionByName(part)
    return ids.distinct().orderBy(key).limit(n)


def _first_groups(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    business = tables.businesses(spark, data_dir)
    reviews = tables.reviews(spark, data_dir)
    keys = F.broadcast(first_keys(n, business, reviews))
    groups = cogroup(business.join(keys, "business_id", "left_semi").select(*BUSINESS_COLUMNS),
                     reviews.join(keys, "business_id", "left_semi").select(*REVIEW_COLUMNS),
                     "business_id", "businesses", "reviews", how="full")
    return groups


def business_review_cogroup(spark: SparkSession, data_dir: str, n: int = 5,
                            output: str | None = None) -> DataFrame:
    """The ``n`` smallest business ids of either table with both bags of rows.

    The groups are also written as colon-separated lines with
    ``{(...),(...)}`` bags, to ``output`` or a new work folder.
    """
    groups = cut_lineage(_first_groups(spark, data_dir, n))
    write_lines(groups.orderBy("business_id").select(group_line().alias("value")), step_dir(spark, output, "groups"))
    return groups


def business_review_groups_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every business id of either table with its record bag and review bag."""
    business = tables.businesses(spark, data_dir)
    reviews = tables.reviews(spark, data_dir)
    return cogroup(business.select(*BUSINESS_COLUMNS), reviews.select(*REVIEW_COLUMNS),
                   "business_id", "businesses", "reviews", how="full")


def _tuple_text(fields: list[Column]) -> Column:
    return F.concat(F.lit("("), F.concat_ws(",", *[F.coalesce(f, F.lit("")) for f in fields]),
                    F.lit(")"))


def _bag_text(bag: str, render) -> Column:
    return F.concat(F.lit("{"), F.array_join(F.transform(F.col(bag), render), ","), F.lit("}"))


def group_line() -> Column:
    """``key:{(record),...}:{(review),...}`` with nulls as empty text."""
    business_bag = _bag_text("businesses", lambda s: _tuple_text(
        [s["business_id"], s["full_address"], s["categories"]]))
    review_bag = _bag_text("reviews", lambda s: _tuple_text(
        [s["review_id"], s["user_id"], s["business_id"], decimal_text(s["stars"])]))
    return F.concat_ws(":", F.coalesce(F.col("business_id"), F.lit("")), business_bag, review_bag)


def business_review_group_lines(spark: SparkSession, data_dir: str, n: int = 5,
                                output: str | None = None) -> DataFrame:
    """The first ``n`` cogroups as text lines with nested bags, also written to ``output`` or a new work folder."""
    groups = _first_groups(spark, data_dir, n)
    lines = cut_lineage(groups.select("business_id", group_line().alias("line")))
    write_lines(lines.orderBy("business_id").select("line"), step_dir(spark, output, "group-lines"))
    return lines.select("line")


def flattened_reviews_outside_region(spark: SparkSession, data_dir: str, pattern: str = ".*CA.*",
                                     groups: int = 5, n: int = 5,
                                     output: str | None = None) -> DataFrame:
    """Up to ``n`` review-record pairs from the first review groups with local records.

    Groups are the ``groups`` smallest business ids of reviews; records whose
    address matches ``pattern`` (or is null) are not local. Pairs multiply
    repeats on both sides. The groups are chosen before pairing, so fewer
    than ``n`` rows may come back. They are also written as colon-separated
    text, to ``output`` or a new work folder.
    """
    business = tables.businesses(spark, data_dir)
    reviews = tables.reviews(spark, data_dir)
    keys = F.broadcast(first_keys(groups, reviews))
    local = business.where(F.col("full_address").isNotNull()
                           & ~full_match("full_address", pattern)) \
        .join(keys, "business_id", "left_semi")
    picked = reviews.join(keys, "business_id", "left_semi")
    pairs = picked.join(local, "business_id").select(*REVIEW_COLUMNS, "full_address", "categories")
    result = cut_lineage(pairs.orderBy("business_id", "review_id", "user_id", "stars",
                           "full_address", "categories").limit(n))
    write_delimited(result, step_dir(spark, output, "flattened"), ":")
    return result


def review_groups_outside_region(spark: SparkSession, data_dir: str, pattern: str = ".*CA.*") -> DataFrame:
    """Every reviewed business with all its reviews and those of its records outside a region.

    Records whose address matches ``pattern`` as a whole, or is missing, are
    left out; a business without others has an empty bag. ``flatten_bags``
    turns the groups into one row for each pair of review and record.
    """
    local = tables.businesses(spark, data_dir).where(
        F.col("full_address").isNotNull() & ~full_match("full_address", pattern))
    return cogroup(tables.reviews(spark, data_dir).select(*REVIEW_COLUMNS), local.select(*BUSINESS_COLUMNS),
                   "business_id", "reviews", "businesses", how="left")
