"""Filtering, matching and joining business records with their reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.functions.address import category_names, postal_code, state_code
from ratingscope.functions.text import record_line
from ratingscope.operators.relational import first_record_per_key, top_k_per_group, union_tagged
from ratingscope.plans.business_ranking import BUSINESS_COLUMNS, business_states
from ratingscope.session import cut_lineage, step_dir
from ratingscope.sources import tables
from ratingscope.sources.text import write_lines

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars"]


def businesses_in_place(spark: SparkSession, data_dir: str, place: str = "Palo Alto",
                        output: str | None = None) -> DataFrame:
    """Distinct ids of businesses with a record whose address contains ``place``.

    ``contains`` is pushed into the Parquet scan as a string filter; the
    distinct is a partial aggregate. The ids are also written as text,
    one per line, to ``output`` or a new work folder.
    """
    business = tables.businesses(spark, data_dir)
    result = business.where(F.col("full_address").contains(place)).select("business_id").distinct()
    result = cut_lineage(result)
    write_lines(result, step_dir(spark, output, "businesses-in-place"))
    return result


def search_business_records(spark: SparkSession, data_dir: str, text: str = "Stanford") -> DataFrame:
    """Ids of records whose ``id^address^categories`` line contains ``text``; repeats stay."""
    business = tables.businesses(spark, data_dir)
    line = record_line(BUSINESS_COLUMNS, "^")
    return business.where(line.contains(text)).select("business_id")


def user_stars_in_place(spark: SparkSession, data_dir: str, place: str = "Stanford") -> DataFrame:
    """Distinct (user, stars) from reviews of businesses whose address contains ``place``.

    A left-semi join never multiplies review rows, whatever the number of
    matching records per id; the planner broadcasts the id set only when its
    measured size is under the broadcast threshold.
    """
    ids = (tables.businesses(spark, data_dir)
           .where(F.col("full_address").contains(place)).select("business_id"))
    reviews = tables.reviews(spark, data_dir).where(F.col("stars").isNotNull())
    return (reviews.join(ids, "business_id", "left_semi")
            .select("user_id", "stars").distinct())


def business_first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per id: smallest address, then categories, nulls first."""
    return first_record_per_key(tables.businesses(spark, data_dir), "business_id",
                                ["full_address", "categories"])


def businesses_without_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """First record of every business id that no review names."""
    business = tables.businesses(spark, data_dir)
    reviewed = tables.reviews(spark, data_dir).select("business_id").distinct()
    unreviewed = business.join(reviewed, "business_id", "left_anti")
    return first_record_per_key(unreviewed, "business_id", ["full_address", "categories"])


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business id that matches no record: its review rows and whether trimming would match."""
    ids = tables.businesses(spark, data_dir).select("business_id").distinct()
    # Counting first leaves one row per id and task to shuffle, however popular a business is.
    counted = tables.reviews(spark, data_dir).groupBy("business_id").agg(F.count(F.lit(1)).alias("rows"))
    orphans = counted.join(ids, "business_id", "left_anti")
    trimmed = orphans.withColumn("__trimmed", F.trim(F.col("business_id")))
    known = ids.select(F.col("business_id").alias("__trimmed"), F.lit(True).alias("__known"))
    return (trimmed.join(known, "__trimmed", "left")
            .select("business_id", "rows",
                    F.coalesce(F.col("__known"), F.lit(False)).alias("trimmed_match")))


def reviews_of_known_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review row whose business id has a record, kept once per row."""
    ids = tables.businesses(spark, data_dir).select("business_id")
    return tables.reviews(spark, data_dir).join(ids, "business_id", "left_semi").select(*REVIEW_COLUMNS)


def review_business_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review paired with every record of its business (inner join)."""
    reviews = tables.reviews(spark, data_dir)
    business = tables.businesses(spark, data_dir)
    return reviews.join(business, "business_id").select(*REVIEW_COLUMNS, "full_address", "categories")


def tagged_business_review_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business and review rows in one relation, each marked with its origin."""
    out = union_tagged("source", business=tables.businesses(spark, data_dir),
                       review=tables.reviews(spark, data_dir))
    return out.select("source", "business_id", "full_address", "categories",
                      "review_id", "user_id", "stars")


def business_state_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """State and postal code from the end of every distinct (id, address)."""
    business = tables.businesses(spark, data_dir).where(F.col("full_address").isNotNull())
    pairs = business.select("business_id", "full_address").distinct()
    return pairs.select("business_id", "full_address",
                        state_code("full_address").alias("state"),
                        postal_code("full_address").alias("postal_code"))


def _rated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.reviews(spark, data_dir).where(F.col("stars").isNotNull()).select("business_id", "stars")


def state_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: reviewed businesses, rated review rows and their mean stars.

    Stars are first reduced to (sum, count) per business id, so the join to
    the state table carries one row per business rather than one per review.
    """
    states = business_states(tables.businesses(spark, data_dir))
    per_business = (_rated_reviews(spark, data_dir).groupBy("business_id")
                    .agg(F.sum("stars").alias("s"), F.count(F.lit(1)).alias("n")))
    return (per_business.join(states, "business_id")
            .groupBy("state")
            .agg(F.count(F.lit(1)).alias("businesses"), F.sum("n").alias("reviews"),
                 (F.sum("s") / F.sum("n")).alias("avg_stars")))


def category_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category of each id's first record: businesses, rated reviews and mean stars."""
    first = first_record_per_key(tables.businesses(spark, data_dir), "business_id",
                                 ["full_address", "categories"])
    cats = (first.select("business_id", F.explode(F.array_distinct(category_names("categories")))
                         .alias("category")))
    per_business = (_rated_reviews(spark, data_dir).groupBy("business_id")
                    .agg(F.sum("stars").alias("s"), F.count(F.lit(1)).alias("n")))
    return (cats.join(per_business, "business_id", "left")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("businesses"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("reviews"),
                 (F.sum("s") / F.sum("n")).alias("avg_stars")))


def state_top_categories(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per state, the k categories carried by the most businesses (first records).

    State and categories both come from each id's first record; ties go to
    the category name in binary order.
    """
    first = first_record_per_key(tables.businesses(spark, data_dir), "business_id",
                                 ["full_address", "categories"])
    cats = (first.select("business_id", state_code("full_address").alias("state"),
                         F.explode(F.array_distinct(category_names("categories"))).alias("category"))
            .where(F.col("state").isNotNull()))
    counts = cats.groupBy("state", "category").agg(F.count(F.lit(1)).alias("businesses"))
    ranked = top_k_per_group(counts, "state", [F.col("businesses").desc(), F.col("category").asc()], k)
    return ranked.select("state", "rank", "category", "businesses")
