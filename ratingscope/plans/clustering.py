"""k-means clustering of movies by their dense rating vectors (Lloyd's algorithm).

The vectors stay distributed. Each round the driver holds only the ``k``
centroids (k x d numbers): assignment is a pandas UDF that compares each
Arrow batch of vectors with the centroids in NumPy, and the new centroids
are per-cluster means from ``Summarizer`` (a partial aggregate, one running
mean per cluster per task).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingscope.functions.vectors import pad
from ratingscope.operators.relational import top_k_per_group
from ratingscope.session import cut_lineage
from ratingscope.sources import tables


def padded_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """(movie_id, v) with every vector zero-padded to the longest length, and that length."""
    width = vectors.agg(F.max(F.size("cells"))).first()[0] or 0
    return vectors.select("movie_id", pad("cells", width).alias("v")), int(width)


NEAREST = T.StructType([T.StructField("cluster", T.LongType()), T.StructField("distance", T.DoubleType())])


def nearest_centroid(centroids: list[list[float]]):
    """A pandas UDF: (cluster, squared distance) of the nearest centroid, lowest index on ties."""
    c = np.asarray(centroids, dtype=np.float64)

    @F.pandas_udf(NEAREST)
    def nearest(v: pd.Series) -> pd.DataFrame:
        if len(v) == 0:
            return pd.DataFrame({"cluster": np.array([], dtype=np.int64), "distance": np.array([])})
        x = np.stack(v.to_numpy())
        d = np.empty((len(x), len(c)))
        for j in range(len(c)):
            d[:, j] = ((x - c[j]) ** 2).sum(axis=1)
        best = d.argmin(axis=1)
        return pd.DataFrame({"cluster": best.astype(np.int64), "distance": d[np.arange(len(x)), best]})

    return nearest


def assign(vectors: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Nearest centroid by squared Euclidean distance; ties go to the lower index."""
    found = nearest_centroid(centroids)(F.col("v"))
    return (vectors.withColumn("__n", found)
            .withColumn("cluster", F.col("__n.cluster")).withColumn("distance", F.col("__n.distance"))
            .drop("__n"))


@dataclass
class KMeansResult:
    centroids: list[list[float]]
    trace: list[tuple[int, float, float]]
    assignments: DataFrame


def fit_kmeans(vectors: DataFrame, k: int = 10, rounds: int = 10,
               seeds: list[list[float]] | None = None) -> KMeansResult:
    """Lloyd's algorithm for a fixed number of rounds, starting from ``seeds``.

    Without seeds, the vectors of the ``k`` smallest movie ids start the
    centroids. An empty cluster keeps its centroid. After the last update
    every vector is assigned once more; the shift is reported per round,
    never used to stop.
    """
    padded, _ = padded_vectors(vectors)
    padded = padded.persist()
    if seeds is None:
        seeds = [list(r["v"]) for r in padded.orderBy("movie_id").limit(k).collect()]
    centroids = [list(map(float, c)) for c in seeds]
    trace = []
    for rnd in range(1, rounds + 1):
        assigned = assign(padded, centroids).withColumn("__vec", array_to_vector("v"))
        stats = (assigned.groupBy("cluster")
                 .agg(vector_to_array(Summarizer.mean(F.col("__vec"))).alias("mean"),
                      F.sum("distance").alias("cost"))
                 .collect())
        cost = float(sum(r["cost"] for r in stats))
        updated = [list(c) for c in centroids]
        for r in stats:
            updated[int(r["cluster"])] = list(r["mean"])
        shift = float(sum(sum((a - b) ** 2 for a, b in zip(old, new))
                          for old, new in zip(centroids, updated)))
        trace.append((rnd, cost, shift))
        centroids = updated
    padded.unpersist()
    final = assign(padded, centroids).select("movie_id", "cluster", "distance")
    return KMeansResult(centroids, trace, final)


def movie_cluster_assignments(spark: SparkSession, data_dir: str, k: int = 10, rounds: int = 10) -> DataFrame:
    """Final cluster of every movie vector and its squared distance to the centroid."""
    return fit_kmeans(tables.item_vectors(spark, data_dir), k, rounds).assignments


def movie_cluster_centroids(spark: SparkSession, data_dir: str, k: int = 10, rounds: int = 10) -> DataFrame:
    """Centroids after the last update and the number of movies finally assigned to each."""
    result = fit_kmeans(tables.item_vectors(spark, data_dir), k, rounds)
    schema = T.StructType([T.StructField("cluster", T.LongType()),
                           T.StructField("centroid", T.ArrayType(T.DoubleType()))])
    centroids = spark.createDataFrame([(i, c) for i, c in enumerate(result.centroids)], schema)
    members = result.assignments.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"))
    return (centroids.join(members, "cluster", "left")
            .select("cluster", "centroid", F.coalesce("members", F.lit(0)).cast("bigint").alias("members")))


def kmeans_round_trace(spark: SparkSession, data_dir: str, k: int = 10, rounds: int = 10) -> DataFrame:
    """Per round: the within-cluster cost before the update and the total centroid shift."""
    result = fit_kmeans(tables.item_vectors(spark, data_dir), k, rounds)
    schema = T.StructType([T.StructField("round", T.LongType()), T.StructField("cost", T.DoubleType()),
                           T.StructField("shift", T.DoubleType())])
    return spark.createDataFrame(result.trace, schema)


def movie_cluster_report(spark: SparkSession, data_dir: str, k: int = 10, rounds: int = 10,
                         per_cluster: int = 5) -> DataFrame:
    """Up to ``per_cluster`` titled movies of each cluster (smallest ids first).

    A member without a catalogue row keeps its slot but is dropped. The
    at most ``k * per_cluster`` rows are also printed, one block per cluster.
    """
    result = fit_kmeans(tables.item_vectors(spark, data_dir), k, rounds)
    firsts = top_k_per_group(result.assignments, "cluster", [F.col("movie_id").asc()], per_cluster)
    report = cut_lineage(firsts.join(tables.movies(spark, data_dir), "movie_id").select(
        "cluster", "movie_id", "title", "genres"))
    for cluster, rows in groupby(report.orderBy("cluster", "movie_id").collect(), key=lambda row: row["cluster"]):
        print(f"cluster {cluster}", *(f"  {row['movie_id']} {row['title']} {row['genres']}" for row in rows), sep="\n")
    return report


def sample_seed_movies(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 0) -> DataFrame:
    """``k`` distinct movie vectors chosen by a seeded hash order (a reproducible sample)."""
    vectors = tables.item_vectors(spark, data_dir)
    return (vectors.orderBy(F.xxhash64(F.lit(seed), F.col("movie_id")), F.col("movie_id"))
            .limit(k).select("movie_id", "cells"))
