"""Current business averages over late, edited and redelivered reviews, made up for the test."""

import os
import subprocess
import sys
import tempfile
from datetime import datetime, timezone

import pytest

from ratingscope.sources.keyed import MOST_PARTS, KeyedTable
from ratingscope.sources.tables import TIMED_REVIEW_SCHEMA
from ratingscope.streaming import current_average

NEXT_PROCESS = """
import sys
from ratingscope.session import build_session
from ratingscope.streaming.current_average import start_current_business_averages
from ratingscope.streaming.common import run_until_caught_up
run_until_caught_up(start_current_business_averages(build_session("local[2]", conf={"spark.sql.shuffle.partitions": "3"}), *sys.argv[1:]))
"""


def at(day: int) -> datetime:
    return datetime(2026, 1, day, tzinfo=timezone.utc)


def test_new_versions_replace_known_ones_without_python(spark):
    known = spark.createDataFrame([("r1", "u1", "b1", 5.0, at(3), at(4)), ("r2", "u2", "b1", 3.0, at(1), at(1))], TIMED_REVIEW_SCHEMA)
    arrived = spark.createDataFrame([
        ("r1", "u1", "b1", 1.0, at(2), at(5)), ("r2", "u2", "b1", 4.0, at(6), at(6)), ("r2", "u2", "b1", 2.0, at(5), at(7)),
        ("r3", "u3", "b2", 2.0, at(1), at(1)), ("r4", "u4", "b2", 9.0, at(1), at(1))], TIMED_REVIEW_SCHEMA)
    changed = current_average.new_versions(arrived, known)
    assert {(r.review_id, r.stars, r.before) for r in changed.collect()} == {("r2", 4.0, 3.0), ("r3", 2.0, None)}
    # One call of Python for each review took most of the stream's time.
    assert "Pandas" not in changed._jdf.queryExecution().toString()


def test_versions_stay_readable_over_an_automatic_compaction(spark):
    row = spark.createDataFrame([(0, "x")], "id long, value string")
    table = KeyedTable(spark, "versions", row.schema, ["id"], tempfile.mkdtemp(prefix="versions-"), winner=["value"]).create()
    for i in range(MOST_PARTS):
        table.load(spark.createDataFrame([(i % 3, f"v{i:03d}")], row.schema))
    before, opened = table.version(), table.read()
    table.load(spark.createDataFrame([(2, "w"), (9, None)], row.schema))
    assert opened.count() == 3 and table.read().count() == 4
    changes = table.changes(before, table.version(), ["value"], spark.createDataFrame([(1,), (2,), (9,)], "id long"))
    assert {r.id: r.change for r in changes.collect()} == {1: "unchanged", 2: "changed", 9: "added"}


def test_a_failed_load_leaves_the_table_readable(spark):
    schema = "id long, value string"
    table = KeyedTable(spark, "failing", spark.createDataFrame([], schema).schema, ["id"], tempfile.mkdtemp(prefix="failing-")).create()
    table.load(spark.createDataFrame([(1, "a")], schema))
    version = table.version()
    try:
        table.load(spark.range(3).selectExpr("id", "raise_error('disk full') value"))
        raise AssertionError("the load did not fail")
    except Exception as error:
        assert "disk full" in str(error)
    assert table.version() == version and [tuple(r) for r in table.read().collect()] == [(1, "a")]
