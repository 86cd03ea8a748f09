"""Movie-to-movie similarity: probe searches and all-movie neighbour lists."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingscope.functions.vectors import nonzero, total
from ratingscope.operators.pairs import pair_gram
from ratingscope.operators.products import top_products
from ratingscope.operators.relational import top_k, top_k_per_group
from ratingscope.plans.clustering import padded_vectors
from ratingscope.plans.ratings import cells
from ratingscope.session import cut_lineage
from ratingscope.sources import tables


CENTRES = ("all", "observed")


def _centre(x: np.ndarray, center: str = "all") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows minus the mean of their non-zero cells; also the rated counts and centred norms.

    ``center="all"`` shifts every cell, unrated zeros included;
    ``center="observed"`` shifts only the rated (non-zero) cells and leaves
    unrated cells at 0.
    """
    rated_cells = x != 0
    rated = rated_cells.sum(axis=1)
    mean = np.where(rated > 0, x.sum(axis=1) / np.maximum(rated, 1), 0.0)
    c = x - mean[:, None]
    if center == "observed":
        c = np.where(rated_cells, c, 0.0)
    return c, rated, np.sqrt((c * c).sum(axis=1))


def dense_cosine_to(probe: np.ndarray, center: str = "all"):
    """A pandas UDF: cosine of each mean-centred vector with the centred ``probe``.

    Null for vectors without a rated cell or with a zero centred norm.
    """
    pc, _, pn = _centre(probe[None, :], center)
    pc, pn = pc[0], float(pn[0])

    @F.pandas_udf(T.DoubleType())
    def cosine(v: pd.Series) -> pd.Series:
        if len(v) == 0:
            return pd.Series([], dtype=np.float64)
        c, rated, norm = _centre(np.stack(v.to_numpy()), center)
        ok = (rated > 0) & (norm > 0)
        sim = (c @ pc) / np.where(ok, norm * pn, 1.0)
        return pd.Series(sim).where(ok, None)

    return cosine


# Similarities are ranked on 12 decimals: scores that are mathematically equal
# but were summed in a different order then tie and fall to the id order.
RANK_DECIMALS = 12


def rank_key(column: str) -> F.Column:
    return F.round(F.col(column), RANK_DECIMALS).desc()


def _rank_and_title(scored: DataFrame, movies: DataFrame, k: int) -> DataFrame:
    ranked = top_k(scored, [rank_key("similarity"), F.col("movie_id").asc()], k)
    return ranked.join(movies, "movie_id").select("movie_id", "title", "genres", "similarity", "rank")


def similar_movies(spark: SparkSession, data_dir: str, movie_id: int = 1, k: int = 5,
                   center: str = "all") -> DataFrame:
    """The k movies most similar to the probe by cosine of mean-centred dense vectors.

    Each vector is centred on the mean of its non-zero cells: every cell,
    unrated zeros included, with ``center="all"``; only the rated cells with
    ``center="observed"``. Vectors are zero-padded to the longest length. The
    probe's single row is fetched (one vector), then all vectors are scored
    in one vectorised pass with no join.
    """
    if center not in CENTRES:
        raise ValueError(f"unknown center: {center}")
    padded, _ = padded_vectors(tables.item_vectors(spark, data_dir))
    probe = padded.where(F.col("movie_id") == movie_id).select("movie_id", "v").first()
    movies = tables.movies(spark, data_dir)
    empty = spark.createDataFrame([], "movie_id bigint, similarity double")
    if probe is None:
        return _rank_and_title(empty, movies, k)
    p = np.asarray(probe["v"], dtype=np.float64)
    _, rated, norm = _centre(p[None, :], center)
    if rated[0] == 0 or norm[0] == 0:
        return _rank_and_title(empty, movies, k)
    scored = (padded.where(F.col("movie_id") != probe["movie_id"])
              .select("movie_id", dense_cosine_to(p, center)("v").alias("similarity"))
              .where(F.col("similarity").isNotNull()))
    return _rank_and_title(scored, movies, k)


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def centred_unit(vectors: pd.Series) -> pd.Series:
    """Vectors centred on the mean of their non-zero cells and scaled to length 1; null if that is undefined."""
    if len(vectors) == 0:
        return pd.Series([], dtype=object)
    centred, rated, norm = _centre(np.stack(vectors.to_numpy()))
    return pd.Series([row / n if some and n > 0 else None for row, some, n in zip(centred, rated, norm)])


def similar_movies_many_probes(spark: SparkSession, data_dir: str, text: str = "1", k: int = 5,
                               include_self: bool = False) -> DataFrame:
    """The k most similar movies of every movie whose id, in decimal digits, contains ``text``.

    Similarity is that of :func:`similar_movies`. All probes are searched at
    once, block by block (see ``top_products``), and each is compared with all
    movies, other probes included; with ``include_self`` also with itself.
    Similarities are ranked on 9 decimals. Movies without a catalogue row are
    dropped after ranking, so their rank stays unused.
    """
    padded, _ = padded_vectors(tables.item_vectors(spark, data_dir))
    units = cut_lineage(padded.select("movie_id", centred_unit("v").alias("vector")).where("vector is not null"))
    excluded = F.lit(None).cast("array<long>") if include_self else F.array("movie_id")
    probes = (units.where(F.col("movie_id").cast("string").contains(text))
              .select(F.col("movie_id").alias("query_id"), "vector", excluded.alias("excluded")))
    best = top_products(probes, units.withColumnRenamed("movie_id", "item_id"), k, decimals=9, block=2048)
    return (best.withColumnsRenamed({"query_id": "probe_id", "item_id": "movie_id", "value": "similarity"})
            .join(tables.movies(spark, data_dir), "movie_id")
            .select("probe_id", "rank", "movie_id", "title", "genres", "similarity"))


def centred_cells(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current cells centred on each movie's mean cell, and each movie's centred norm.

    The cells are read several times, so they are saved once to the checkpoint folder.
    """
    current = cells(ratings)
    stats = current.groupBy("movie_id").agg(F.avg("rating").alias("__mean"))
    centred = cut_lineage(current.join(stats, "movie_id").select(
        "user_id", "movie_id", (F.col("rating") - F.col("__mean")).alias("c")))
    norms = centred.groupBy("movie_id").agg(F.sqrt(F.sum(F.col("c") * F.col("c"))).alias("norm"))
    return centred, norms


def similar_movies_observed(spark: SparkSession, data_dir: str, movie_id: int = 1, k: int = 10) -> DataFrame:
    """The k movies most similar to the probe by cosine of observed-centred sparse ratings.

    Only users who rated the probe contribute products; movies with no
    common rater score 0.
    """
    centred, norms = centred_cells(tables.ratings(spark, data_dir))
    probe_cells = centred.where(F.col("movie_id") == movie_id).select("user_id", F.col("c").alias("__pc"))
    dots = (centred.where(F.col("movie_id") != movie_id).join(probe_cells, "user_id")
            .groupBy("movie_id").agg(F.sum(F.col("c") * F.col("__pc")).alias("__dot")))
    probe_norm = norms.where(F.col("movie_id") == movie_id).select("norm").scalar()
    scored = (norms.where((F.col("movie_id") != movie_id) & (F.col("norm") > 0))
              .join(dots, "movie_id", "left")
              .select("movie_id", F.try_divide(F.coalesce("__dot", F.lit(0.0)), F.col("norm") * probe_norm)
                      .alias("similarity"))
              .where(F.col("similarity").isNotNull() & ~F.isnan("similarity")))
    return _rank_and_title(scored, tables.movies(spark, data_dir), k)


def item_item_top_neighbors(spark: SparkSession, data_dir: str, k: int = 10, min_common: int = 3) -> DataFrame:
    """For every movie, its k most similar movies over at least ``min_common`` common raters.

    Pair statistics come from per-task Gram matrices over the bounded movie
    catalogue (see ``pair_gram``); norms are over each movie's full set of
    raters.
    """
    centred, norms = centred_cells(tables.ratings(spark, data_dir))
    gram = pair_gram(centred.select(F.col("user_id").alias("member"), F.col("movie_id").alias("item"),
                                    F.col("c").alias("value")))
    gram = gram.where(F.col("common") >= min_common)
    na = norms.select(F.col("movie_id").alias("first"), F.col("norm").alias("__na"))
    nb = norms.select(F.col("movie_id").alias("second"), F.col("norm").alias("__nb"))
    scored = (gram.join(na, "first").join(nb, "second")
              .where((F.col("__na") > 0) & (F.col("__nb") > 0))
              .select("first", "second", "common",
                      F.try_divide(F.col("dot"), F.col("__na") * F.col("__nb")).alias("similarity")))
    both = scored.select(F.col("first").alias("movie_id"), F.col("second").alias("neighbor_id"),
                         "similarity", "common").unionByName(
        scored.select(F.col("second").alias("movie_id"), F.col("first").alias("neighbor_id"),
                      "similarity", "common"))
    ranked = top_k_per_group(both, "movie_id", [rank_key("similarity"), F.col("neighbor_id").asc()], k)
    return ranked.select("movie_id", "rank", "neighbor_id", "similarity", "common")


def movie_vector_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie vector: rated (non-zero) cells, their mean, and the stored width."""
    vectors = tables.item_vectors(spark, data_dir)
    rated = nonzero("cells")
    return vectors.select(
        "movie_id", F.size(rated).cast("bigint").alias("rated"),
        F.when(F.size(rated) > 0, total(rated) / F.size(rated)).alias("mean"),
        F.size("cells").cast("bigint").alias("width"))
