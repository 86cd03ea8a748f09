"""Per-day rating counts over the rating stream.

``daily_rating_counts`` keeps every day open: late rows update their day
whenever they arrive; the aggregation state (one row per day) lives in the
checkpoint and updated days are upserted into a keyed sink table.
``watermarked_rating_counts`` finalizes a day once the event-time watermark
(latest rating time seen minus the lateness bound) passes its end, appends
it once to a file sink, and drops rows that arrive after that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ratingscope.functions.dates import utc_date
from ratingscope.sources.keyed import KeyedTable, table_name
from ratingscope.sources.tables import RATING_SCHEMA
from ratingscope.streaming.common import BATCH_COLUMN, read_stream, start, upsert_into

DAILY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("rows", T.LongType()),
    T.StructField("ratings_sum", T.DoubleType()),
    T.StructField("avg_rating", T.DoubleType()),
    T.StructField(BATCH_COLUMN, T.LongType()),
])


def daily_counts(ratings: DataFrame) -> DataFrame:
    """Running (day, rows, ratings_sum, avg_rating) by UTC day of rating time."""
    return (ratings.groupBy(utc_date("rated_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("rating").alias("ratings_sum"))
            .withColumn("avg_rating", F.col("ratings_sum") / F.col("rows")))


def daily_table(spark: SparkSession, work_dir: str) -> KeyedTable:
    name = table_name("daily_rating_counts", work_dir)
    return KeyedTable(spark, name, DAILY_SCHEMA, ["day"], f"{work_dir}/table",
                      winner=[BATCH_COLUMN])


def start_daily_rating_counts(spark: SparkSession, source_dir: str, work_dir: str,
                              available_now: bool = True,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count ratings per day as files arrive; state and progress live under ``work_dir``."""
    table = daily_table(spark, work_dir).create()
    stream = daily_counts(read_stream(spark, source_dir, RATING_SCHEMA, max_files_per_trigger))
    return start(stream, f"{work_dir}/checkpoint", available_now, output_mode="update",
                 foreach_batch=upsert_into(table, with_batch=True))


def daily_rating_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The sink table of the daily counts stream."""
    return daily_table(spark, work_dir).read().drop(BATCH_COLUMN)


def watermarked_counts(ratings: DataFrame, lateness: str) -> DataFrame:
    windowed = (ratings.withWatermark("rated_at", lateness)
                .groupBy(F.window("rated_at", "1 day").alias("w"))
                .agg(F.count(F.lit(1)).alias("rows"), F.sum("rating").alias("ratings_sum")))
    return windowed.select(utc_date(F.col("w.start")).alias("day"), "rows", "ratings_sum",
                           (F.col("ratings_sum") / F.col("rows")).alias("avg_rating"))


def start_watermarked_rating_counts(spark: SparkSession, source_dir: str, work_dir: str,
                                    lateness: str = "2 days", available_now: bool = True,
                                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each day's final counts once its lateness bound has passed."""
    stream = watermarked_counts(read_stream(spark, source_dir, RATING_SCHEMA, max_files_per_trigger),
                                lateness)
    return start(stream, f"{work_dir}/checkpoint", available_now, output_mode="append",
                 sink_path=f"{work_dir}/sink")


def watermarked_rating_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    """Finalized days written by the watermarked stream."""
    return spark.read.schema(DAILY_SCHEMA).parquet(f"{work_dir}/sink").drop(BATCH_COLUMN)
