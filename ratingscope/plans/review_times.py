"""Reports over reviews with their times: rating trends and bursts of reviews."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingscope.functions.dates import utc_date
from ratingscope.sources import tables

REVIEW_KEY = ["review_id", "user_id", "business_id"]


def business_rating_trend(spark: SparkSession, data_dir: str,
                          since: datetime = datetime(2026, 7, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Per business, number and mean stars of its reviews from ``since`` on and before, and the change.

    Only the latest version of an edited review counts, and only rows with 1
    to 5 stars. Versions collapse per review first, so a business with very
    many reviews is spread over tasks.
    """
    latest = (tables.timed_reviews(spark, data_dir).where(F.col("stars").between(1, 5))
              .groupBy(*REVIEW_KEY).agg(F.max(F.struct("reviewed_at", "arrived_at", "stars")).alias("version")))
    stars = F.col("version.stars")
    recent = F.unix_micros("version.reviewed_at") >= int(since.timestamp()) * 1_000_000
    return latest.groupBy("business_id").agg(
        F.count(F.when(recent, 1)).alias("recent_reviews"), F.avg(F.when(recent, stars)).alias("recent_avg"),
        F.count(F.when(~recent, 1)).alias("earlier_reviews"), F.avg(F.when(~recent, stars)).alias("earlier_avg"),
    ).withColumn("change", F.col("recent_avg") - F.col("earlier_avg"))


def review_bursts(spark: SparkSession, data_dir: str, days: int = 28, factor: float = 5.0,
                  min_reviews: int = 10) -> DataFrame:
    """UTC days on which a business got more than ``factor`` times its usual number of reviews.

    Usual is the daily average of the ``days`` calendar days before. A review
    counts once, on the day it was first written. The window runs over daily
    counts, so a business never has more rows there than days.
    """
    first = (tables.timed_reviews(spark, data_dir).groupBy(*REVIEW_KEY)
             .agg(utc_date(F.min("reviewed_at")).alias("day")))
    daily = first.groupBy("business_id", "day").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("user_id").alias("reviewers"))
    before = Window.partitionBy("business_id").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    return (daily.withColumn("daily_average", F.coalesce(F.sum("reviews").over(before), F.lit(0)) / F.lit(days))
            .where((F.col("reviews") >= min_reviews) & (F.col("reviews") > F.lit(factor) * F.col("daily_average"))))
