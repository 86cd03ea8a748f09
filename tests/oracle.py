"""Helpers to compare a Spark job with its DuckDB SQL statement."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ["businesses", "reviews", "movies", "ratings", "item_vectors",
          "prediction_requests", "inbound_lines", "timed_reviews"]


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in [t for t in TABLES if t in sql]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def normalize(value, digits: int = 9):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(normalize(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v, digits) for v in value)
    return value


def sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 9) -> None:
    names, expected = duck_rows(data_dir, sql)
    got = spark_rows(spark_df)
    assert [c.lower() for c in spark_df.columns] == [n.lower() for n in names], (spark_df.columns, names)
    exp_n = sorted((normalize(r, digits) for r in expected), key=sort_key)
    got_n = sorted((normalize(r, digits) for r in got), key=sort_key)
    assert len(got_n) == len(exp_n), (len(got_n), len(exp_n))
    for g, e in zip(got_n, exp_n):
        assert g == e, (g, e)
