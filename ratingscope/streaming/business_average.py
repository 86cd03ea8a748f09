"""Running mean stars per business over the review stream.

The aggregation state holds one (sum, count) per business in the checkpoint;
each micro-batch emits the businesses it changed and they are upserted into
a keyed table, so the table always equals the batch job over every review
that has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ratingscope.sources.keyed import KeyedTable, table_name
from ratingscope.sources.tables import REVIEW_SCHEMA
from ratingscope.streaming.common import BATCH_COLUMN, read_stream, start, upsert_into

AVERAGE_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("avg_stars", T.DoubleType()),
    T.StructField("rated", T.LongType()),
    T.StructField(BATCH_COLUMN, T.LongType()),
])


def running_average(reviews: DataFrame) -> DataFrame:
    rated = reviews.where(F.col("stars").isNotNull())
    return rated.groupBy("business_id").agg(F.avg("stars").alias("avg_stars"),
                                            F.count(F.lit(1)).alias("rated"))


def average_table(spark: SparkSession, work_dir: str) -> KeyedTable:
    name = table_name("business_average", work_dir)
    return KeyedTable(spark, name, AVERAGE_SCHEMA, ["business_id"], f"{work_dir}/table",
                      winner=[BATCH_COLUMN])


def start_running_business_average(spark: SparkSession, source_dir: str, work_dir: str,
                                   available_now: bool = True,
                                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    table = average_table(spark, work_dir).create()
    stream = running_average(read_stream(spark, source_dir, REVIEW_SCHEMA, max_files_per_trigger))
    return start(stream, f"{work_dir}/checkpoint", available_now, output_mode="update",
                 foreach_batch=upsert_into(table, with_batch=True))


def running_business_average(spark: SparkSession, work_dir: str) -> DataFrame:
    return average_table(spark, work_dir).read().drop(BATCH_COLUMN)
