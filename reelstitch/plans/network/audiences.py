"""Find similar films based on the users who rate them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelstitch.operators.cooccurrence import find_nearest_items
from reelstitch.operators.minhash import find_similar_sets
from reelstitch.plans.ratings.cleaning import (
    is_valid_rating,
    get_latest_ratings,
    read_ratings,
)
from reelstitch.workspace import materialize

MIN_FAN_RATING = 4.0
MIN_SHARED_FANS = 3
MAX_NEIGHBOURS = 10

MIN_AUDIENCE = 20
MIN_OVERLAP = 0.15


def find_similar_films_by_fans(ratings: DataFrame) -> DataFrame:
    """Find each film's nearest neighbours by the cosine similarity of their sets of fans."""
    high_ratings = get_latest_ratings(ratings).filter(col("rating") >= MIN_FAN_RATING)
    fans = materialize(high_ratings.select("movie_id", "user_id").toDF("item", "group"))
    neighbours = find_nearest_items(fans, MIN_SHARED_FANS, MAX_NEIGHBOURS)
    return neighbours.toDF(
        "movie_id", "neighbour_rank", "other_movie_id", "n_shared", "similarity"
    )


def find_overlapping_audiences(ratings: DataFrame) -> DataFrame:
    """Use MinHash to find pairs of frequently rated films with similar sets of raters."""
    raters = ratings.filter(is_valid_rating()).select("movie_id", "user_id").distinct()
    audiences = materialize(raters.toDF("set_id", "member"))
    pairs = find_similar_sets(audiences, MIN_AUDIENCE, MIN_OVERLAP)
    return pairs.select("set_a", "set_b", "size_a", "size_b", "overlap").toDF(
        "movie_id_a", "movie_id_b", "n_users_a", "n_users_b", "approx_overlap"
    )


def similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar films for each film, based on the users who liked them."""
    return find_similar_films_by_fans(read_ratings(spark, data_dir))


def approx_shared_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of films rated by largely the same users, such as sequels.

    Nearly every pair that shares 30% of its raters is found, and none below 15% is returned.
    """
    return find_overlapping_audiences(read_ratings(spark, data_dir))
