"""Typed readers for the Parquet tables the jobs consume.

Every table is read with a declared schema, so no footer sampling or schema
merging happens at scan time, and Catalyst prunes columns and pushes filters
into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BUSINESS_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("full_address", T.StringType()),
    T.StructField("categories", T.StringType()),
])

REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
])

TIMED_REVIEW_SCHEMA = T.StructType([
    *REVIEW_SCHEMA.fields,
    T.StructField("reviewed_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])

MOVIE_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATING_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

ITEM_VECTOR_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("cells", T.ArrayType(T.DoubleType())),
])

PREDICTION_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
])

INBOUND_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "businesses": BUSINESS_SCHEMA,
    "reviews": REVIEW_SCHEMA,
    "timed_reviews": TIMED_REVIEW_SCHEMA,
    "movies": MOVIE_SCHEMA,
    "ratings": RATING_SCHEMA,
    "item_vectors": ITEM_VECTOR_SCHEMA,
    "prediction_requests": PREDICTION_REQUEST_SCHEMA,
    "inbound_lines": INBOUND_LINE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "businesses")


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def timed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "timed_reviews")


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_vectors")


def prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_requests")


def inbound_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inbound_lines")
