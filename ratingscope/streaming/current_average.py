"""Current mean stars per business over a stream of reviews that are edited and arrive late.

The state is a keyed table in the checkpoint folder that holds the latest
version of every review. A version that replaces it takes back the stars
counted before; one that is older than the version known, or equal to it,
changes nothing, so edits may arrive before the review they edit. Keying the
state by review spreads a business with very many reviews over all tasks. The
differences of each micro-batch are summed per business and added to a second
keyed table, whose rows remember the batch they hold. The reviews are stored
after the totals, so a batch that is replayed after a failure finds the
differences again and adds them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ratingscope.sources.keyed import KeyedTable, table_name
from ratingscope.sources.tables import TIMED_REVIEW_SCHEMA
from ratingscope.streaming.common import BATCH_COLUMN, read_stream, start

TOTALS_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("reviews", T.LongType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("last_reviewed_at", T.TimestampType()),
    T.StructField(BATCH_COLUMN, T.LongType()),
])
REVIEW = ["review_id", "user_id", "business_id"]
VERSION = ["reviewed_at", "arrived_at", "stars"]


def new_versions(reviews: DataFrame, known: DataFrame) -> DataFrame:
    """The reviews whose latest version is not the ``known`` one, with that version and ``before``, the stars it replaces.

    Rows without 1 to 5 stars are ignored. The latest version is the one
    written last, then arrived last, then with most stars.
    """
    version, none = F.struct(*VERSION), F.lit(None)
    rows = reviews.where(F.col("stars").between(1, 5)).select(*REVIEW, version.alias("version"), none.alias("old"))
    latest = (rows.unionByName(known.select(*REVIEW, none.alias("version"), version.alias("old")))
              .groupBy(*REVIEW).agg(F.max("version").alias("version"), F.max("old").alias("old")))
    changed = latest.where("version is not null and (old is null or version > old)")
    return changed.select(*REVIEW, "version.*", F.col("old.stars").alias("before"))


def totals_table(spark: SparkSession, work_dir: str) -> KeyedTable:
    return KeyedTable(spark, table_name("current_average", work_dir), TOTALS_SCHEMA, ["business_id"],
                      f"{work_dir}/table", winner=[BATCH_COLUMN])


def versions_table(spark: SparkSession, work_dir: str) -> KeyedTable:
    return KeyedTable(spark, table_name("current_versions", work_dir), TIMED_REVIEW_SCHEMA, REVIEW,
                      f"{work_dir}/checkpoint/reviews", winner=VERSION)


def start_current_business_averages(spark: SparkSession, source_dir: str, work_dir: str, available_now: bool = True,
                                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    table, versions = totals_table(spark, work_dir).create(), versions_table(spark, work_dir).create()

    def add(batch: DataFrame, batch_id: int) -> None:
        changed = new_versions(batch, versions.read()).persist()
        change = changed.groupBy("business_id").agg(
            F.count_if(F.col("before").isNull()).alias("more"), F.sum(F.col("stars") - F.coalesce("before", F.lit(0.0))).alias("more_stars"),
            F.max("reviewed_at").alias("reviewed_at"))
        stored = change.join(table.read(), "business_id", "left").where(
            F.col(BATCH_COLUMN).isNull() | (F.col(BATCH_COLUMN) < batch_id))
        table.load(stored.select(
            "business_id", (F.coalesce("reviews", F.lit(0)) + F.col("more")).alias("reviews"),
            (F.coalesce("stars", F.lit(0.0)) + F.col("more_stars")).alias("stars"),
            F.greatest("last_reviewed_at", "reviewed_at").alias("last_reviewed_at"), F.lit(batch_id).alias(BATCH_COLUMN)))
        versions.load(changed)
        changed.unpersist()

    return start(read_stream(spark, source_dir, TIMED_REVIEW_SCHEMA, max_files_per_trigger), f"{work_dir}/checkpoint",
                 available_now, foreach_batch=add)


def current_business_averages(spark: SparkSession, work_dir: str) -> DataFrame:
    """(business_id, reviews, avg_stars, last_reviewed_at) over the latest version of every review that has arrived."""
    return totals_table(spark, work_dir).read().select(
        "business_id", "reviews", (F.col("stars") / F.col("reviews")).alias("avg_stars"), "last_reviewed_at")
