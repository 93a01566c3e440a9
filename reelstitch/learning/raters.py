"""Rating prediction and user segmentation models."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    zeroifnull,
    zip_with,
)

from reelstitch.film_rules import RATING_SCALE
from reelstitch.operators.histogram import observed_buckets, pivot_counts
from reelstitch.operators.joins import (
    fits_one_task,
    hint_hash_join_if_small,
    repartition_by_size,
    lookup_join,
)
from reelstitch.plans.catalog.reconcile import read_films
from reelstitch.plans.catalog.unfold import first_attribute_name
from reelstitch.plans.ratings.bias import fit_biases
from reelstitch.plans.ratings.cleaning import get_latest_ratings, read_ratings
from reelstitch.workspace import materialize

MIN_RATINGS_TO_HOLD_OUT = 5
OFFSET_ITERATIONS = 2

N_SEGMENTS = 8
MIN_RATINGS_TO_SEGMENT = 10


def hold_out_latest(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deduplicated ratings into a training set and each active user's most recent rating."""
    latest_ratings = materialize(get_latest_ratings(ratings))
    last_rating = F.max(struct("rated_epoch", "movie_id", "rating"))
    held_out = materialize(
        latest_ratings.groupBy("user_id")
        .agg(F.count("*").alias("n_ratings"), last_rating.alias("last"))
        .filter(col("n_ratings") >= MIN_RATINGS_TO_HOLD_OUT)
        .select("user_id", "last.movie_id", "last.rating")
    )
    training = latest_ratings.drop("rated_epoch").join(
        held_out, ["user_id", "movie_id"], "left_anti"
    )
    return training, held_out


def predict_ratings(training: DataFrame, pairs: DataFrame) -> DataFrame:
    """Predict a rating for each (user, film) pair as the global mean plus user and film biases."""
    global_mean, film_biases, user_biases = fit_biases(
        materialize(training), OFFSET_ITERATIONS
    )
    for key, biases in (("movie_id", film_biases), ("user_id", user_biases)):
        pairs = lookup_join(
            pairs, biases.select(key, col("offset").alias(f"by_{key}")), [key]
        )
    estimate = zeroifnull("by_movie_id") + zeroifnull("by_user_id") + global_mean
    clipped = least(greatest(estimate, lit(RATING_SCALE[0])), lit(RATING_SCALE[-1]))
    return pairs.withColumn("predicted_rating", clipped).drop(
        "by_movie_id", "by_user_id"
    )


def _build_genre_profiles(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each active user's rating count and an array of their rating shares by main genre."""
    main_genres = materialize(
        films.select(
            col("kaggle_id").alias("movie_id"),
            first_attribute_name("genres").alias("genre"),
        )
    )
    genres = observed_buckets(main_genres, "genre", prefix="").values()
    columns = {f"genre_{i}": genre for i, genre in enumerate(genres)}
    n_ratings = ratings.count()
    if not fits_one_task(n_ratings):
        # Avoid skew: a sort-merge join would hold all ratings of the most popular film in one task.
        main_genres = hint_hash_join_if_small(main_genres, main_genres.count())
    latest_ratings = get_latest_ratings(
        repartition_by_size(ratings, ["user_id", "movie_id"], n_ratings)
    )
    joined = lookup_join(latest_ratings, main_genres, ["movie_id"], "inner")
    # Partial aggregation in the join stage would create a wide row for nearly every rating.
    ratings_by_user = repartition_by_size(joined, ["user_id"], n_ratings)
    counts = [zeroifnull(name) for name in columns]
    shares = array(*(count / col("n_ratings") for count in counts)).cast(
        "array<double>"
    )
    return (
        pivot_counts(ratings_by_user, "user_id", "genre", lit(1), columns)
        .withColumn("n_ratings", sum(counts, lit(0).cast("bigint")))
        .filter(col("n_ratings") >= MIN_RATINGS_TO_SEGMENT)
        .select("user_id", "n_ratings", shares.alias("profile"))
    )


def cluster_users_by_genre(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Cluster genre profiles with k-means and compute each user's distance to their centroid."""
    profiles = materialize(_build_genre_profiles(films, ratings))
    features = profiles.withColumn("features", array_to_vector("profile"))
    if profiles.isEmpty():
        clustered = features.withColumn("prediction", lit(0))
    else:
        # Only the row solver handles fewer distinct profiles than clusters.
        clustered = (
            KMeans(k=N_SEGMENTS, seed=1, tol=0.01, solver="row")
            .fit(features)
            .transform(features)
        )
    centroids = clustered.groupBy("prediction").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("centre")
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: F.pow(share - mean, 2)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    segment = (col("prediction") + 1).alias("segment_no")
    # Safe to broadcast: there is only one centroid per cluster.
    return clustered.join(broadcast(centroids), "prediction").select(
        "user_id", "n_ratings", segment, distance.alias("distance")
    )


def predict_held_out_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active user's latest rating from all the other ratings."""
    return predict_ratings(*hold_out_latest(read_ratings(spark, data_dir)))


def rater_taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active users into eight segments by the genres they rate."""
    return cluster_users_by_genre(
        read_films(spark, data_dir), read_ratings(spark, data_dir)
    )
