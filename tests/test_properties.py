"""Error bounds of the approximate jobs, keyed-table laws and output round trips."""

import math
import os
import tempfile
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingscope.plans import (business_lookup, business_ranking, groups,
                               keyed_tables, ratings, similarity)
from ratingscope.sources.keyed import KeyedTable
from ratingscope.sources.text import read_item_vectors


def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-")


@pytest.mark.parametrize("center", ["all", "observed"])
def test_similar_movies_matches_numpy_for_a_rated_probe(spark, sf001, center):
    vec = pd.read_parquet(f"{sf001}/item_vectors.parquet")
    width = vec.cells.map(len).max()
    x = {r.movie_id: np.pad(np.asarray(r.cells, float), (0, width - len(r.cells))) for r in vec.itertuples()}
    probe = 2

    def centred(v):
        nz = v[v != 0]
        if not len(nz):
            return None
        return v - nz.mean() if center == "all" else np.where(v != 0, v - nz.mean(), 0.0)

    pc = centred(x[probe])
    sims = []
    for m, v in x.items():
        c = centred(v)
        if m == probe or c is None or np.linalg.norm(c) == 0:
            continue
        sims.append((-(c @ pc) / (np.linalg.norm(c) * np.linalg.norm(pc)), m))
    expected = [m for _, m in sorted(sims)[:5]]
    movies = set(pd.read_parquet(f"{sf001}/movies.parquet").movie_id)
    got = similarity.similar_movies(spark, sf001, movie_id=probe, center=center).orderBy("rank").collect()
    assert [r.movie_id for r in got] == [m for m in expected if m in movies]


def test_keyed_lifecycle_reload_changes_nothing(spark, tiny):
    report = keyed_tables.keyed_table_lifecycle(spark, tiny, location=scratch_dir()).collect()
    by = {(r.table_name, r.action): r for r in report}
    for table in ("business", "review"):
        assert by[(table, "load")].rows == by[(table, "reload")].rows > 0
        assert by[(table, "truncate")].rows == 0
        assert by[(table, "drop")].exists is False
    bids = pd.read_parquet(f"{tiny}/businesses.parquet").business_id.nunique()
    assert by[("business", "load")].rows == bids


def test_report_lines_round_trip(spark, sf001):
    out = scratch_dir() + "/lines"
    lines = [r.line for r in business_ranking.top_rated_report_lines(spark, sf001, output=out).collect()]
    written = [r.value for r in spark.read.text(out).collect()]
    assert sorted(lines) == sorted(written) and len(lines) > 0
    for line in written:
        assert len(line.split("\t")) == 4 and "." in line.split("\t")[3]


def test_group_lines_written(spark, sf001):
    out = scratch_dir() + "/groups"
    groups.business_review_cogroup(spark, sf001, output=out)
    written = [r.value for r in spark.read.text(out).collect()]
    expected = [r.line for r in groups.business_review_group_lines(spark, sf001).collect()]
    assert sorted(written) == sorted(expected) and len(written) == 5


def test_item_vectors_text_round_trip(spark, tiny):
    out = scratch_dir() + "/vectors"
    vectors = ratings.ratings_to_item_vectors(spark, tiny, output=out)
    back = read_item_vectors(spark, out)
    a = sorted((r.movie_id, tuple(r.cells)) for r in vectors.collect())
    b = sorted((r.movie_id, tuple(r.cells)) for r in back.collect())
    assert a == b


def test_item_vectors_save_ratings_not_zeros(spark, tiny, monkeypatch):
    saved = []
    monkeypatch.setattr(ratings, "cut_lineage", lambda df: saved.append(df) or df)
    ratings.ratings_to_item_vectors(spark, tiny, output=scratch_dir() + "/vectors")
    assert saved[0].selectExpr("sum(size(__cells))").first()[0] == ratings.latest_rating_per_user_movie(spark, tiny).count()


def test_place_ids_written_one_per_line(spark, sf001):
    out = scratch_dir() + "/ids"
    ids = {r.business_id for r in business_lookup.businesses_in_place(spark, sf001, output=out).collect()}
    assert {r.value for r in spark.read.text(out).collect()} == ids


def _copy_with_repeats(src: str, dst: str, table: str) -> None:
    os.makedirs(dst, exist_ok=True)
    for name in ("businesses", "reviews", "movies", "ratings", "item_vectors", "prediction_requests",
                 "inbound_lines"):
        df = pd.read_parquet(f"{src}/{name}.parquet")
        if name == table:
            df = pd.concat([df, df], ignore_index=True)
        df.to_parquet(f"{dst}/{name}.parquet")


@pytest.mark.parametrize("job", [business_lookup.businesses_in_place, business_lookup.user_stars_in_place,
                                 business_ranking.top_rated_business_details])
def test_repeating_business_records_changes_nothing(spark, tiny, job):
    doubled = scratch_dir()
    _copy_with_repeats(tiny, doubled, "businesses")
    a = sorted(map(tuple, job(spark, tiny).collect()), key=repr)
    b = sorted(map(tuple, job(spark, doubled).collect()), key=repr)
    assert a == b


def test_cogroup_flattens_to_the_join(spark, tiny):
    groups_all = groups.business_review_groups_all(spark, tiny).collect()
    flat = sorted((r.review_id, b.full_address) for g in groups_all for b in g.businesses for r in g.reviews)
    joined = sorted((r.review_id, r.full_address) for r in business_lookup.review_business_rows(spark, tiny).collect())
    assert [tuple(map(str, x)) for x in flat] == [tuple(map(str, x)) for x in joined]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_business_by_id_returns_one_stored_record(spark, dataset):
    from tests.conftest import data_root
    data_dir = f"{data_root()}/{dataset}"
    b = pd.read_parquet(f"{data_dir}/businesses.parquet")
    records = {tuple(None if pd.isna(v) else v for v in r) for r in b.itertuples(index=False)}
    smallest = min(b.business_id)
    got = keyed_tables.business_by_id(spark, data_dir, location=scratch_dir()).collect()
    assert len(got) == 1 and got[0].business_id == smallest and tuple(got[0]) in records
    repeated = b.business_id.value_counts().index[0]
    again = keyed_tables.business_by_id(spark, data_dir, business_id=repeated, location=scratch_dir()).collect()
    assert len(again) == 1 and tuple(again[0]) in records
    assert keyed_tables.business_by_id(spark, data_dir, business_id="no such id",
                                       location=scratch_dir()).count() == 0


def test_every_matching_probe_lists_itself_then_its_nearest(spark):
    folder = tempfile.mkdtemp(prefix="probe-match-")
    vectors = {5: [1.0, 2.0, 0.0, 4.0], 11: [5.0, 1.0, 3.0, 0.0], 12: [4.0, 1.0, 3.0, 1.0],
               21: [1.0, 5.0, 1.0, 2.0], 30: [5.0, 2.0, 4.0, 1.0], 41: [0.0, 0.0, 2.0, 5.0],
               50: [0.0, 0.0, 0.0, 0.0]}
    pd.DataFrame({"movie_id": list(vectors), "cells": list(vectors.values())}).to_parquet(
        f"{folder}/item_vectors.parquet")
    pd.DataFrame({"movie_id": list(vectors), "title": [f"Movie {m}" for m in vectors],
                  "genres": ["Drama"] * len(vectors)}).to_parquet(f"{folder}/movies.parquet")
    # 1 is no id, but 11, 12, 21 and 41 contain it: all four are probes.
    found = similarity.similar_movies_many_probes(spark, folder, "1", k=6, include_self=True).orderBy("rank").collect()
    assert {r.probe_id for r in found} == {11, 12, 21, 41}
    for probe in (11, 12, 21, 41):
        listed = [r for r in found if r.probe_id == probe]
        exact = similarity.similar_movies(spark, folder, movie_id=probe, k=5).orderBy("rank").collect()
        assert [r.movie_id for r in listed] == [probe] + [r.movie_id for r in exact]
        assert abs(listed[0].similarity - 1.0) < 1e-12
        assert 50 not in [r.movie_id for r in listed]
    assert similarity.similar_movies(spark, folder, movie_id=1).count() == 0


PAIR = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])


def test_keyed_table_outlives_the_session_and_writes_only_new_rows(spark):
    location = scratch_dir()
    big = spark.range(20000).select(F.col("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    KeyedTable(spark, "pairs", PAIR, ["k"], location, winner=["v"]).create().load(big)

    def stored() -> int:
        return sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(location) for f in names)

    before = stored()
    later = KeyedTable(spark.newSession(), "pairs", PAIR, ["k"], location, winner=["v"]).create()
    later.load(later.spark.createDataFrame([(1, "zz"), (50000, None)], PAIR))
    assert stored() - before < before / 20
    assert later.read().count() == 20001 and later.lookup(k=1).first().v == "zz"
    later.compact()
    assert later.read().count() == 20001 and later.lookup(k=50000).first().v is None
    later.truncate()
    assert later.read().isEmpty() and stored() < before / 20


def test_failed_load_leaves_the_table_as_it_was(spark):
    table = KeyedTable(spark, "pairs", PAIR, ["k"], scratch_dir(), winner=["v"])
    table.load(spark.createDataFrame([(1, "a")], PAIR))
    broken = spark.range(5).select(F.raise_error(F.lit("no more input")).cast("long").alias("k"), F.lit("b").alias("v"))
    with pytest.raises(Exception, match="no more input"):
        table.load(broken)
    assert [tuple(row) for row in table.read().collect()] == [(1, "a")]


def line(feed: str, number: int, text: str) -> tuple:
    """A delivered line, made up for the test."""
    return f"{feed}/batch=0001/a.txt", number, feed, 1, datetime(2025, 1, 1), text
