"""Keyed business and review tables: bulk loads, lookups and table lifecycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingscope.session import cut_lineage, new_work_dir, step_dir
from ratingscope.sources import tables
from ratingscope.sources.keyed import KeyedTable, table_name
from ratingscope.sources.tables import BUSINESS_SCHEMA, REVIEW_SCHEMA

REVIEW_KEY = ["review_id", "user_id", "business_id", "stars"]


def business_keyed(spark: SparkSession, location: str, name: str) -> KeyedTable:
    """One stored row per business id: the record with the greatest (address, categories)."""
    return KeyedTable(spark, name, BUSINESS_SCHEMA, ["business_id"], location,
                      winner=["full_address", "categories"])


def review_keyed(spark: SparkSession, location: str, name: str) -> KeyedTable:
    """One stored row per distinct review row, clustered by stars for star lookups."""
    return KeyedTable(spark, name, REVIEW_SCHEMA, REVIEW_KEY, location,
                      cluster_by=["stars"])


def _saved_then_dropped(found: DataFrame, table: KeyedTable) -> DataFrame:
    """The rows, saved to the checkpoint folder; their table is truncated and dropped."""
    saved = cut_lineage(found)
    table.truncate().drop()
    return saved


def business_by_id(spark: SparkSession, data_dir: str, business_id: str | None = None,
                   location: str | None = None) -> DataFrame:
    """Bulk-load businesses into a keyed table and fetch the stored record of one id.

    Without ``business_id`` the smallest stored id is fetched. A table at
    ``location`` stays; without one, the table is emptied and dropped once the
    record has been saved.
    """
    folder = step_dir(spark, location, "business-table")
    table = business_keyed(spark, folder, table_name("business", folder))
    table.create().load(tables.businesses(spark, data_dir))
    stored = table.read()
    if business_id is None:
        wanted = stored.select(F.min("business_id")).scalar()
        found = stored.where(F.col("business_id") == wanted)
    else:
        found = table.lookup(business_id=business_id)
    return found if location else _saved_then_dropped(found, table)


def reviews_with_stars(spark: SparkSession, data_dir: str, stars: float = 4.0, n: int = 10,
                       location: str | None = None) -> DataFrame:
    """Bulk-load reviews into a keyed table and fetch ``n`` stored reviews with ``stars``.

    Rows with null stars are not stored; exact repeats collapse, while a
    re-rated review is a second row. The table stays or goes as in
    :func:`business_by_id`.
    """
    folder = step_dir(spark, location, "review-table")
    table = review_keyed(spark, folder, table_name("review", folder))
    table.create().load(tables.reviews(spark, data_dir).where(F.col("stars").isNotNull()))
    found = table.lookup(stars=float(stars)).orderBy("review_id", "user_id", "business_id").limit(n)
    return found if location else _saved_then_dropped(found, table)


LIFECYCLE_SCHEMA = T.StructType([
    T.StructField("step", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("exists", T.BooleanType()),
])


def keyed_table_lifecycle(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Create both keyed tables, load, reload, truncate and drop them.

    Returns one row per step with the table's row count after it, so the
    report shows that a reload changes nothing and truncation empties the
    table.
    """
    location = location or new_work_dir(spark, "lifecycle")
    business = business_keyed(spark, f"{location}/business", "business")
    review = review_keyed(spark, f"{location}/review", "review")
    business_rows = tables.businesses(spark, data_dir)
    review_rows = tables.reviews(spark, data_dir).where(F.col("stars").isNotNull())
    report = []

    def record(action: str, table: KeyedTable) -> None:
        exists = table.exists()
        rows = table.read().count() if exists else None
        report.append((len(report) + 1, action, table.name, rows, exists))

    for table, rows in ((business, business_rows), (review, review_rows)):
        table.create()
        record("create", table)
        table.load(rows)
        record("load", table)
        table.load(rows)
        record("reload", table)
        table.truncate()
        record("truncate", table)
        table.drop()
        record("drop", table)
    return spark.createDataFrame(report, LIFECYCLE_SCHEMA)
