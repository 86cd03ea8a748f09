"""Approximate nearest neighbours by adaptive scans of rotated vectors.

Vectors are dealt to lists around centroids, and a query looks only into the
lists nearest to it. There the dimensions, rotated at random, are read in
blocks: after each block a hypothesis test on the partial distance gives up
candidates that will hardly be among the nearest, so few are read to the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.session import cut_lineage

BLOCK = 16
FOUND = "query_id long, vec_ids array<long>, scores array<double>"


@dataclass
class ListIndex:
    """Centroids, rotation, how many lists to probe, and a sample that bounds each query's scores."""

    centroids: np.ndarray
    rotation: np.ndarray
    probes: int
    sample_ids: np.ndarray
    sample: np.ndarray


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(vec_id, vector) of vectors with only finite components, not all zero, in doubles."""
    plain = vectors.select(F.col(id_column).cast("long").alias("vec_id"),
                           F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return plain.where("vec_id is not null").where(finite & F.exists("vector", lambda x: x != 0))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.float64)


def fit_index(vectors: DataFrame, sample_rows: int = 10000, list_rows: int = 1000, most_lists: int = 4096,
              neighbours: int = 20, cover: float = 0.985, seed: int = 5) -> ListIndex | None:
    """Fit centroids on at most ``sample_rows`` vectors; None if there is no vector.

    Only vectors of the most usual length count (of equally usual ones, the shortest).
    The number of lists follows the number of vectors. As many lists are probed
    as hold ``cover`` of the sample's own nearest neighbours.
    """
    usual = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if usual is None:
        return None
    width, total = usual
    rows = (vectors.where(F.size("vector") == width)
            .orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toPandas())
    sample, rng = _matrix(rows["vector"]), np.random.default_rng(seed)
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    lists = int(min(most_lists, max(1, total // list_rows), max(1, len(unit) // 8)))
    centroids = unit[rng.choice(len(unit), lists, replace=False)]
    for _ in range(10):
        nearest = np.argmax(unit @ centroids.T, axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, unit)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centroids)
    nearest = np.argmax(unit @ centroids.T, axis=1)
    tried = sample[:500]
    scores = tried @ sample.T
    np.fill_diagonal(scores, -np.inf)
    best = np.argsort(-scores, axis=1)[:, :neighbours]
    ranks = np.argsort(np.argsort(-(tried @ centroids.T), axis=1), axis=1)
    needed = np.take_along_axis(ranks, nearest[best], axis=1)
    probes = int(np.quantile(needed, cover, method="higher")) + 1
    rotation = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0]
    return ListIndex(centroids, rotation, probes, rows["vec_id"].to_numpy(), sample)


def scan_list(queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, known: list, vectors: np.ndarray,
              vec_ids: np.ndarray, rotation: np.ndarray, neighbours: int, doubt: float = 3.0) -> Iterator[tuple[int, list, list]]:
    """The nearest vectors of one list for each query, as (query_id, vec_ids, scores).

    Candidates that score below ``least`` are of no use. ``known`` holds each
    query's vectors that set this bound; they are never given up. ``doubt`` is
    the number of standard errors a partial distance must exceed its limit by.
    """
    place = {vec_id: at for at, vec_id in enumerate(vec_ids.tolist())}
    turned, width = vectors @ rotation, vectors.shape[1]
    columns = [np.ascontiguousarray(turned[:, at:at + BLOCK]) for at in range(0, width, BLOCK)]
    squares = [np.einsum("ij,ij->i", block, block) for block in columns]
    norms = np.einsum("ij,ij->i", vectors, vectors)
    for query, query_id, floor, sure, turned_query in zip(queries, query_ids, least, known, queries @ rotation):
        limits = norms + query @ query - 2 * floor  # squared distance at which the score is ``floor``
        left, partial = np.flatnonzero(vec_ids != query_id), 0.0
        for i, (block, square) in enumerate(zip(columns, squares)):
            part = turned_query[i * BLOCK:(i + 1) * BLOCK]
            whole = len(left) == len(vec_ids)
            partial = partial + part @ part + (square if whole else square[left]) - 2 * ((block if whole else block[left]) @ part)
            seen = min(width, (i + 1) * BLOCK)
            spare = (1 + doubt / np.sqrt(seen)) ** 2 if seen < width else 1 + 1e-9
            kept = partial * (width / seen) <= limits[left] * spare + 1e-9
            left, partial = left[kept], partial[kept]
            if not len(left):
                break
        held = [place[vec_id] for vec_id in sure if vec_id in place]
        if held:
            left = np.union1d(left, held)
        if len(left):
            scores = vectors[left] @ query
            order = np.lexsort((vec_ids[left], -scores))[:neighbours]
            yield int(query_id), vec_ids[left][order].tolist(), scores[order].tolist()


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = 20, index: ListIndex | None = None,
                       part_rows: int = 4000, query_rows: int = 20000) -> DataFrame:
    """The ``neighbours`` vectors of largest inner product for each query vector.

    Both tables are (vec_id, vector) as :func:`usable` returns them. A query's
    own id is no candidate; ties go to the smaller vec_id. Returns query_id,
    rank (from 1), vec_id and score; no rows if a table is empty. Vectors whose
    length differs from the index take no part. A query looks into further lists
    until they hold enough vectors, so it has fewer rows only if the table does.
    A long list is split into parts of about ``part_rows``, and copied only if
    more than ``query_rows`` queries look into it, so no task holds an unbounded
    share of either.
    """
    index = index or fit_index(vectors, neighbours=neighbours)
    spark = vectors.sparkSession
    if index is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = index.sample.shape[1]

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(list=np.argmax(_matrix(batch["vector"]) @ index.centroids.T, axis=1))

    sized = F.size("vector") == width
    lists = cut_lineage(vectors.where(sized).mapInPandas(dealt, "vec_id long, vector array<double>, list int"))
    sizes = {row["list"]: row["n"] for row in lists.groupBy("list").agg(F.count("*").alias("n")).collect()}
    parts = {number: -(-n // part_rows) for number, n in sizes.items()}
    members = np.array([sizes.get(number, 0) for number in range(len(index.centroids))])
    home = np.argmax(index.sample @ index.centroids.T, axis=1)

    def probed(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All lists, nearest first, and whether each query looks into them."""
        near = np.argsort(-(points @ index.centroids.T), axis=1)
        before = np.cumsum(members[near], axis=1) - members[near]
        return near, (np.arange(len(members)) < index.probes) | (before <= neighbours)

    def wanted_lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(members), dtype=np.int64)
        for batch in batches:
            for at in range(0, len(batch), 256):
                near, looked = probed(_matrix(batch["vector"].iloc[at:at + 256]))
                total += np.bincount(near[looked], minlength=len(total))
        yield pd.DataFrame({"list": np.flatnonzero(total), "n": total[total > 0]})

    asking = queries.where(sized)
    groups = {row["list"]: -(-row["n"] // query_rows) for row in
              asking.mapInPandas(wanted_lists, "list int, n long").groupBy("list").agg(F.sum("n").alias("n")).collect()}

    def sent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.iloc[at:at + 256]
                points, ids = _matrix(some["vector"]), some["vec_id"].to_numpy()
                near, looked = probed(points)
                reached = np.zeros(near.shape, dtype=bool)
                np.put_along_axis(reached, near, looked, axis=1)
                usable_sample = reached[:, home] & (ids[:, None] != index.sample_ids)
                scores = np.where(usable_sample, points @ index.sample.T, -np.inf)
                rows = []
                for query_id, vector, score, order, inside in zip(ids.tolist(), some["vector"], scores, near, looked):
                    best = np.argpartition(-score, neighbours - 1)[:neighbours] if len(score) >= neighbours else []
                    low = float(score[best].min()) if len(best) else -np.inf
                    best, low = (best, low) if np.isfinite(low) else (np.empty(0, dtype=int), -1e300)
                    for number in order[inside].tolist():
                        sure = index.sample_ids[best[home[best] == number]].tolist()
                        rows += [(number, part, query_id % groups[number], query_id, vector, low, sure)
                                 for part in range(parts.get(number, 0))]
                yield pd.DataFrame(rows, columns=["list", "part", "group", "query_id", "vector", "least", "known"])

    asked = asking.mapInPandas(
        sent, "list int, part int, group long, query_id long, vector array<double>, least double, known array<long>")
    split = spark.createDataFrame([(number, parts[number], n) for number, n in groups.items() if number in parts],
                                  "list int, parts int, groups int")
    stored = (lists.join(F.broadcast(split), "list")  # a row for each list
              .select("list", F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part"),
                      F.explode(F.sequence(F.lit(0), F.col("groups") - 1).cast("array<long>")).alias("group"),
                      "vec_id", "vector"))

    def scan(held: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        rows = [] if held.empty or wanted.empty else scan_list(
            _matrix(wanted["vector"]), wanted["query_id"].to_numpy(), wanted["least"].to_numpy(),
            wanted["known"].tolist(), _matrix(held["vector"]), held["vec_id"].to_numpy(), index.rotation, neighbours)
        return pd.DataFrame(rows, columns=["query_id", "vec_ids", "scores"])

    keys = ["list", "part", "group"]
    found = stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(scan, FOUND)
    single = found.select("query_id", F.explode(F.arrays_zip("vec_ids", "scores")).alias("hit"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (single.select("query_id", F.col("hit.vec_ids").alias("vec_id"), F.col("hit.scores").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
