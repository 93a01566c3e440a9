"""Estimate film and user biases to separate film quality from users' rating tendencies."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count, explode, pmod, xxhash64

from reelstitch.operators.joins import hint_hash_join_if_small
from reelstitch.plans.ratings.cleaning import get_latest_ratings, read_ratings
from reelstitch.workspace import materialize, materialize_and_release

ITERATIONS = 10
ITERATIONS_PER_CHECKPOINT = 5

# Regularization: shrink each bias towards zero as if it had this many extra zero-residual ratings.
SHRINKAGE = 5

# Users are hash-partitioned into blocks of about this many ratings; one task aggregates each block.
RATINGS_PER_BLOCK = 5_000_000


class Biases(NamedTuple):
    """Baseline model: a rating is the global mean plus the film and user biases (``offset``)."""

    mean: float | None
    films: DataFrame
    users: DataFrame


def _update_biases(
    totals: DataFrame, key: str, n_keys: int, fixed_biases: DataFrame
) -> DataFrame:
    """Compute each key's ``offset`` from the `fixed_biases` rows that list it in ``partners``."""
    exploded = fixed_biases.select(explode("partners").alias(key), "offset")
    bias_sums = exploded.groupBy(key).agg(F.sum("offset").alias("explained"))
    joined = totals.join(hint_hash_join_if_small(bias_sums, n_keys), key)
    return joined.select(*totals.columns, _regularized_bias(col("explained")))


def _regularized_bias(bias_sum: Column | float) -> Column:
    return ((col("excess") - bias_sum) / (col("n_ratings") + SHRINKAGE)).alias("offset")


def fit_biases(ratings: DataFrame, iterations: int = ITERATIONS) -> Biases:
    """Fit film and user biases by alternating least squares.

    `ratings` must have one row per user and film, and should be cheap to rescan.

    Ratings are aggregated once and collected into adjacency lists: films per user, and users per
    film and user block. Each iteration joins biases to these lists instead of individual ratings.
    """
    ratings = ratings.select("user_id", "movie_id", "rating")
    mean, n_ratings = ratings.agg(avg("rating"), count("*")).first()
    parallelism = ratings.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(parallelism, math.ceil(n_ratings / RATINGS_PER_BLOCK))
    block_id = pmod(xxhash64("user_id"), n_blocks).cast("int")
    partitioned = ratings.withColumn("block", block_id).repartitionById(
        n_blocks, "block"
    )
    residual_aggs = count("*").alias("n_ratings"), F.sum(col("rating") - mean).alias(
        "excess"
    )

    def build_adjacency_lists(
        key: str, neighbor_key: str, *extra_aggs: Column
    ) -> DataFrame:
        neighbors = collect_list(neighbor_key).alias("partners")
        return materialize(
            partitioned.groupBy(key, "block").agg(neighbors, *extra_aggs)
        )

    users_by_film = build_adjacency_lists("movie_id", "user_id")
    films_by_user = build_adjacency_lists("user_id", "movie_id", *residual_aggs)
    mean_rating = avg("rating").alias("mean_rating")
    film_totals = materialize(
        ratings.groupBy("movie_id").agg(*residual_aggs, mean_rating)
    )
    n_films = film_totals.count()
    n_users = films_by_user.count()

    next_films = checkpoint = film_totals.select("*", _regularized_bias(0.0))
    for iteration in range(1, iterations + 1):
        films = next_films.select("movie_id", "offset", "n_ratings", "mean_rating")
        if (iterations - iteration) % ITERATIONS_PER_CHECKPOINT == 0:
            films = checkpoint = materialize_and_release(films, checkpoint)
        film_biases = hint_hash_join_if_small(
            films.select("movie_id", "offset"), n_films
        )
        by_block = users_by_film.join(film_biases, "movie_id").repartitionById(
            n_blocks, "block"
        )
        users = _update_biases(films_by_user, "user_id", n_users, by_block)
        next_films = _update_biases(film_totals, "movie_id", n_films, users)
    return Biases(mean, films, users.select("user_id", "offset"))


def debiased_film_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every rated film while correcting for users who rate everything high or low."""
    ratings = materialize(
        get_latest_ratings(read_ratings(spark, data_dir)).drop("rated_epoch")
    )
    mean, films, _ = fit_biases(ratings)
    score = (col("offset") + mean).alias("score")
    return films.select("movie_id", "n_ratings", "mean_rating", score)
