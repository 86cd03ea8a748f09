"""Ranking businesses by their mean review stars.

Every ranking starts from the same partial aggregate (sum and count of the
non-null stars per business id) and then keeps a bounded top-k. Detail
records are attached *after* the limit, so the join input on the ranked side
is at most ``k`` ids and is broadcast with that proven bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.functions.address import state_code
from ratingscope.functions.text import decimal_text, full_match, record_line
from ratingscope.operators.relational import (average_by, first_record_per_key, top_k,
                                              top_k_per_group)
from ratingscope.session import cut_lineage, step_dir
from ratingscope.sources import tables
from ratingscope.sources.text import write_delimited, write_lines

BUSINESS_COLUMNS = ["business_id", "full_address", "categories"]


def average_stars(reviews: DataFrame) -> DataFrame:
    """(business_id, avg_stars, rated) over the non-null stars of every review row.

    Repeated rows count again and out-of-range values count as given; ids
    whose stars are all null are left out.
    """
    return average_by(reviews.select("business_id", "stars"), "business_id", "stars",
                      "avg_stars", "rated")


def ranked_ids(reviews: DataFrame, k: int, higher_id_wins: bool) -> DataFrame:
    """(business_id, avg_stars, rank) for the top ``k`` ids by mean stars."""
    tie = F.col("business_id").desc() if higher_id_wins else F.col("business_id").asc()
    avg = average_stars(reviews).select("business_id", "avg_stars")
    return top_k(avg, [F.col("avg_stars").desc(), tie], k)


def business_average_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stars and number of rated reviews for every reviewed business."""
    return average_stars(tables.reviews(spark, data_dir))


def top_rated_businesses(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k businesses with the highest mean stars; the lower id wins ties."""
    return ranked_ids(tables.reviews(spark, data_dir), k, higher_id_wins=False)


def top_rated_higher_id_ties(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k businesses with the highest mean stars; the higher id wins ties."""
    return ranked_ids(tables.reviews(spark, data_dir), k, higher_id_wins=True)


def top_rated_min_reviews(spark: SparkSession, data_dir: str, k: int = 10,
                          min_reviews: int = 20) -> DataFrame:
    """Top k by mean stars among businesses with at least ``min_reviews`` rated reviews."""
    avg = average_stars(tables.reviews(spark, data_dir)).where(F.col("rated") >= min_reviews)
    ranked = top_k(avg, [F.col("avg_stars").desc(), F.col("business_id").asc()], k)
    return ranked.select("business_id", "avg_stars", "rated", "rank")


def _top_details(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    reviews = tables.reviews(spark, data_dir)
    business = tables.businesses(spark, data_dir)
    top = ranked_ids(reviews, k, higher_id_wins=True)
    # The ranked side holds at most k rows, so broadcasting it is bounded; the
    # reviews are aggregated once and only the kept ids' records are shuffled.
    kept = business.join(F.broadcast(top), "business_id")
    first = first_record_per_key(kept, "business_id", ["full_address", "categories"],
                                 ["avg_stars", "rank"])
    return first.select(*BUSINESS_COLUMNS, "avg_stars", "rank")


def top_rated_business_details(spark: SparkSession, data_dir: str, k: int = 10,
                               output: str | None = None) -> DataFrame:
    """Top k ids (higher id wins ties), each with its first business record.

    The first record is the one with the smallest address, then categories,
    nulls first. An id without a record keeps its slot but returns no row.
    The rows are also written as tab-separated text, to ``output`` or a new work folder.
    """
    result = cut_lineage(_top_details(spark, data_dir, k))
    write_delimited(result.orderBy("rank").drop("rank"), step_dir(spark, output, "top-rated"), "\t")
    return result


def top_rated_report_lines(spark: SparkSession, data_dir: str, k: int = 10,
                           output: str | None = None) -> DataFrame:
    """The top-rated details as tab-separated lines (no header), also written to ``output`` or a new work folder."""
    details = _top_details(spark, data_dir, k)
    lines = cut_lineage(details.select(
        "rank",
        record_line(["business_id", "full_address", "categories",
                     decimal_text("avg_stars")], "\t").alias("line")))
    write_lines(lines.orderBy("rank").select("line"), step_dir(spark, output, "top-rated-lines"))
    return lines.select("line")


def top_rated_with_all_records(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Every business record of the top k ids (higher id wins ties), with the average."""
    top = ranked_ids(tables.reviews(spark, data_dir), k, higher_id_wins=True)
    business = tables.businesses(spark, data_dir)
    return (business.join(F.broadcast(top), "business_id")
            .select(*BUSINESS_COLUMNS, "avg_stars", "rank"))


def top_rated_business_records(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The unchanged business records of the top k ids (higher id wins ties)."""
    top = ranked_ids(tables.reviews(spark, data_dir), k, higher_id_wins=True)
    business = tables.businesses(spark, data_dir)
    return business.join(F.broadcast(top.select("business_id")), "business_id", "left_semi")


def _region_top(spark: SparkSession, data_dir: str, pattern: str, k: int, inside: bool,
                output: str | None) -> DataFrame:
    business = tables.businesses(spark, data_dir)
    matches = full_match("full_address", pattern)
    local = business.where((matches if inside else ~matches) & F.col("categories").isNotNull())
    avg = average_stars(tables.reviews(spark, data_dir)).select("business_id", "avg_stars")
    joined = local.join(avg, "business_id")
    result = top_k(joined, [F.col("avg_stars").desc(), F.col("business_id").asc(),
                            F.col("full_address").asc(), F.col("categories").asc()], k)
    result = cut_lineage(result.select(*BUSINESS_COLUMNS, "avg_stars", "rank"))
    write_delimited(result.orderBy("rank").drop("rank"), step_dir(spark, output, "region"), ":")
    return result


def top_rated_in_region(spark: SparkSession, data_dir: str, pattern: str = ".*CA.*", k: int = 10,
                        output: str | None = None) -> DataFrame:
    """Top k complete records whose address matches ``pattern`` as a whole string.

    They are also written as colon-separated text, to ``output`` or a new work folder.
    """
    return _region_top(spark, data_dir, pattern, k, True, output)


def top_rated_outside_region(spark: SparkSession, data_dir: str, pattern: str = ".*CA.*",
                             k: int = 10, output: str | None = None) -> DataFrame:
    """Top k complete records whose non-null address does not match ``pattern``.

    They are also written as colon-separated text, to ``output`` or a new work folder.
    """
    return _region_top(spark, data_dir, pattern, k, False, output)


def business_states(business: DataFrame) -> DataFrame:
    """(business_id, state) from each id's first record; ids without a state left out."""
    first = first_record_per_key(business, "business_id", ["full_address", "categories"])
    return (first.select("business_id", state_code("full_address").alias("state"))
            .where(F.col("state").isNotNull()))


def top_rated_per_state(spark: SparkSession, data_dir: str, k: int = 3,
                        min_reviews: int = 5) -> DataFrame:
    """The k best-rated businesses of every state with at least ``min_reviews`` rated reviews."""
    states = business_states(tables.businesses(spark, data_dir))
    avg = average_stars(tables.reviews(spark, data_dir)).where(F.col("rated") >= min_reviews)
    ranked = top_k_per_group(avg.join(states, "business_id"), "state",
                             [F.col("avg_stars").desc(), F.col("business_id").asc()], k)
    return ranked.select("state", "rank", "business_id", "avg_stars", "rated")
