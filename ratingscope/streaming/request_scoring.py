"""Scoring prediction requests as they arrive with a factor model trained beforehand.

The model folder holds the (side, id, factors) rows written by the ALS
factor job. The stream joins each micro-batch of requests with the two
factor tables (a stream-static join) and appends the scores to a file sink,
whose commit log in the checkpoint makes every request scored exactly once
across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ratingscope.operators.factorization import prediction_expr
from ratingscope.sources.tables import PREDICTION_REQUEST_SCHEMA
from ratingscope.streaming.common import read_stream, start

MODEL_SCHEMA = T.StructType([
    T.StructField("side", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("factors", T.ArrayType(T.DoubleType())),
])

SCORE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("prediction", T.DoubleType()),
])


def load_model(spark: SparkSession, model_dir: str) -> tuple[DataFrame, DataFrame]:
    model = spark.read.schema(MODEL_SCHEMA).parquet(model_dir)
    users = model.where(F.col("side") == "user").select(F.col("id").alias("user_id"),
                                                        F.col("factors").alias("__u"))
    items = model.where(F.col("side") == "movie").select(F.col("id").alias("movie_id"),
                                                         F.col("factors").alias("__v"))
    return users, items


def score(requests: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    joined = requests.join(users, "user_id", "left").join(items, "movie_id", "left")
    return joined.select("request_id", "user_id", "movie_id",
                         prediction_expr(F.col("__u"), F.col("__v")).alias("prediction"))


def start_request_scoring(spark: SparkSession, source_dir: str, model_dir: str, work_dir: str,
                          available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    users, items = load_model(spark, model_dir)
    requests = read_stream(spark, source_dir, PREDICTION_REQUEST_SCHEMA, max_files_per_trigger)
    return start(score(requests, users, items), f"{work_dir}/checkpoint", available_now,
                 output_mode="append", sink_path=f"{work_dir}/sink")


def scored_requests(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.schema(SCORE_SCHEMA).parquet(f"{work_dir}/sink")
