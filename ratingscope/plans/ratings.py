"""Rating-table jobs: current ratings, summaries by movie, genre, year and user.

Most jobs start from the *cells*: one current rating per (user, movie),
reduced from all rating rows with a partial aggregate (the latest rating
time wins, then the latest arrival, then the larger rating).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingscope.functions.address import genre_names, title_year
from ratingscope.functions.dates import utc_date, utc_month
from ratingscope.operators.relational import dense_index, top_k_per_group
from ratingscope.session import cut_lineage, step_dir
from ratingscope.sources import tables
from ratingscope.sources.text import vector_line, write_lines

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def latest_cells(ratings: DataFrame) -> DataFrame:
    """(user_id, movie_id, rating, rated_at, times): one current rating per pair."""
    best = ratings.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("rated_at", "ingested_at", "rating")).alias("__best"),
        F.count(F.lit(1)).alias("times"))
    return best.select("user_id", "movie_id", F.col("__best.rating").alias("rating"),
                       F.col("__best.rated_at").alias("rated_at"), "times")


def cells(ratings: DataFrame) -> DataFrame:
    """(user_id, movie_id, rating) current cells."""
    return latest_cells(ratings).select("user_id", "movie_id", "rating")


def latest_rating_per_user_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current rating per (user, movie) and how many rows the pair has."""
    return latest_cells(tables.ratings(spark, data_dir))


def rating_matrix_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users, distinct movies, rating rows and distinct pairs."""
    pairs = (tables.ratings(spark, data_dir).groupBy("user_id", "movie_id")
             .agg(F.count(F.lit(1)).alias("n")))
    return pairs.agg(F.count_distinct("user_id").alias("users"),
                     F.count_distinct("movie_id").alias("movies"),
                     F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                     F.count(F.lit(1)).alias("pairs"))


def movie_stats(ratings: DataFrame) -> DataFrame:
    """Per rated movie: rows, raters, mean and population spread of its cells."""
    return latest_cells(ratings).groupBy("movie_id").agg(
        F.sum("times").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("raters"),
        F.avg("rating").alias("avg_rating"), F.stddev_pop("rating").alias("stddev_rating"),
        F.sum("rating").alias("rating_sum"))


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated movie: rows, raters, mean and spread of current ratings, with its title."""
    stats = movie_stats(tables.ratings(spark, data_dir))
    titles = tables.movies(spark, data_dir).select("movie_id", "title")
    return (stats.join(titles, "movie_id", "left")
            .select("movie_id", "title", "rows", "raters", "avg_rating", "stddev_rating"))


def movie_genres(movies: DataFrame) -> DataFrame:
    """(movie_id, genre) for every genre a catalogue movie carries."""
    return movies.select("movie_id", F.explode(F.array_distinct(genre_names("genres"))).alias("genre"))


def genre_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: catalogue movies, rated movies, cells and mean current rating."""
    stats = movie_stats(tables.ratings(spark, data_dir)).select("movie_id", "raters", "rating_sum")
    genres = movie_genres(tables.movies(spark, data_dir))
    return (genres.join(stats, "movie_id", "left").groupBy("genre").agg(
        F.count(F.lit(1)).alias("movies"), F.count("raters").alias("rated_movies"),
        F.coalesce(F.sum("raters"), F.lit(0)).cast("bigint").alias("ratings"),
        (F.sum("rating_sum") / F.sum("raters")).alias("avg_rating")))


def movie_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year from the title: catalogue movies, cells and mean current rating."""
    stats = movie_stats(tables.ratings(spark, data_dir)).select("movie_id", "raters", "rating_sum")
    years = (tables.movies(spark, data_dir).select("movie_id", title_year("title").alias("year"))
             .where(F.col("year").isNotNull()))
    return (years.join(stats, "movie_id", "left").groupBy("year").agg(
        F.count(F.lit(1)).alias("movies"),
        F.coalesce(F.sum("raters"), F.lit(0)).cast("bigint").alias("ratings"),
        (F.sum("rating_sum") / F.sum("raters")).alias("avg_rating")))


def top_movies_per_genre(spark: SparkSession, data_dir: str, k: int = 5,
                         min_raters: int = 10) -> DataFrame:
    """The k best-rated catalogue movies of each genre among those with enough raters."""
    stats = (movie_stats(tables.ratings(spark, data_dir))
             .where(F.col("raters") >= min_raters).select("movie_id", "avg_rating", "raters"))
    movies = tables.movies(spark, data_dir)
    rows = movie_genres(movies).join(stats, "movie_id").join(movies.select("movie_id", "title"), "movie_id")
    ranked = top_k_per_group(rows, "genre", [F.col("avg_rating").desc(), F.col("movie_id").asc()], k)
    return ranked.select("genre", "rank", "movie_id", "title", "avg_rating", "raters")


def user_rating_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: cells, mean rating and mean offset from each movie's own mean."""
    current = cells(tables.ratings(spark, data_dir))
    means = current.groupBy("movie_id").agg(F.avg("rating").alias("movie_mean"))
    return (current.join(means, "movie_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rated"), F.avg("rating").alias("avg_rating"),
        F.avg(F.col("rating") - F.col("movie_mean")).alias("bias")))


def late_rating_report(spark: SparkSession, data_dir: str, lateness_seconds: int = 86_400) -> DataFrame:
    """Per UTC day of rating time: rows, late rows, early rows and the largest delay."""
    r = tables.ratings(spark, data_dir)
    delay = F.unix_micros("ingested_at") - F.unix_micros("rated_at")
    per_row = r.select(utc_date("rated_at").alias("day"), delay.alias("delay"))
    report = per_row.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay") > lateness_seconds * MICROS_PER_SECOND, 1)).alias("late"),
        F.count(F.when(F.col("delay") < 0, 1)).alias("early"),
        F.max("delay").alias("max_delay"))
    max_delay = F.col("max_delay")
    seconds = ((max_delay - F.pmod(max_delay, F.lit(MICROS_PER_SECOND))) / MICROS_PER_SECOND).cast("bigint")
    return report.select("day", "rows", "late", "early", seconds.alias("max_delay_seconds"))


def prediction_request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month of request: requests, distinct pairs, answerable and unknown-side counts."""
    ratings = tables.ratings(spark, data_dir)
    users = ratings.select("user_id").distinct().withColumn("__known_user", F.lit(True))
    movies = ratings.select("movie_id").distinct().withColumn("__known_movie", F.lit(True))
    requests = (tables.prediction_requests(spark, data_dir)
                .join(users, "user_id", "left").join(movies, "movie_id", "left"))
    ku = F.coalesce(F.col("__known_user"), F.lit(False))
    km = F.coalesce(F.col("__known_movie"), F.lit(False))
    month = utc_month("requested_at")
    return requests.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("user_id", "movie_id").alias("distinct_pairs"),
        F.count(F.when(ku & km, 1)).alias("answerable"),
        F.count(F.when(~ku, 1)).alias("unknown_user"),
        F.count(F.when(~km, 1)).alias("unknown_movie"))


def rated_positions(ratings: DataFrame) -> DataFrame:
    """(movie_id, __cells, __width): each movie's current ratings by the user's position, and the number of users."""
    current = cells(ratings)
    positions = dense_index(current, "user_id")
    n_users = positions.select(F.count(F.lit(1))).scalar()
    placed = current.join(positions, "user_id")
    return placed.groupBy("movie_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "rating"))).alias("__cells")).withColumn("__width", n_users)


def dense_vectors(rated: DataFrame) -> DataFrame:
    """Dense (movie_id, cells) rows: position p holds the p-th user's current rating or 0.0."""
    def with_gap(cell: F.Column, i: F.Column) -> F.Column:
        """A rating preceded by the zeros between it and the one before."""
        before = F.when(i > 0, F.get("__cells", i - 1)["position"]).otherwise(F.lit(-1))
        return F.concat(F.array_repeat(F.lit(0.0), (cell["position"] - before - 1).cast("int")), F.array(cell["rating"]))

    after = F.col("__width") - 1 - F.element_at("__cells", -1)["position"]
    dense = F.concat(F.flatten(F.transform("__cells", with_gap)), F.array_repeat(F.lit(0.0), after.cast("int")))
    return rated.select("movie_id", dense.alias("cells"))


def ratings_to_item_vectors(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The dense movie-by-user matrix of current ratings, users in ascending id order.

    Rows are also written as space-separated text, id first, to ``output`` or a new work folder. Nearly all
    cells are zero, so only the ratings are saved in between, and the text is compressed (gzip).
    """
    vectors = dense_vectors(cut_lineage(rated_positions(tables.ratings(spark, data_dir))))
    write_lines(vectors.select(vector_line("movie_id", "cells").alias("value")), step_dir(spark, output, "item-vectors"),
                compression="gzip")
    return vectors


def movie_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated movie: its current cells and how many give each whole rating 1 to 5."""
    current = cells(tables.ratings(spark, data_dir))
    r = F.col("rating")
    return current.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("cells"),
        *[F.count(F.when(r == float(v), 1)).alias(f"r{v}") for v in range(1, 6)])


def user_top_genres(spark: SparkSession, data_dir: str, k: int = 3, liked: float = 4.0) -> DataFrame:
    """Per user, the k genres with the most current ratings of at least ``liked``.

    Genres come from the catalogue; ties go to the genre name in binary order.
    """
    current = cells(tables.ratings(spark, data_dir)).where(F.col("rating") >= liked)
    genres = movie_genres(tables.movies(spark, data_dir))
    counts = (current.join(genres, "movie_id").groupBy("user_id", "genre")
              .agg(F.count(F.lit(1)).alias("liked")))
    ranked = top_k_per_group(counts, "user_id", [F.col("liked").desc(), F.col("genre").asc()], k)
    return ranked.select("user_id", "rank", "genre", "liked")
