"""Rating reports for catalogue films and directors, using the latest rating per user and film."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    lit,
    percentile,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from reelstitch.operators.dedup import top_per_group
from reelstitch.plans.catalog.reconcile import read_films
from reelstitch.plans.catalog.unfold import distinct_genres, credited_people
from reelstitch.plans.ratings.cleaning import get_latest_ratings, read_ratings
from reelstitch.plans.ratings.trends import aggregate_ratings
from reelstitch.workspace import materialize

# Prior weight for the Bayesian average: the number of pseudo-ratings at the global mean.
PRIOR_RATINGS = 20
FILMS_PER_GENRE = 10


def aggregate_film_ratings(ratings: DataFrame) -> DataFrame:
    """Count and sum the latest ratings of each rated film, keyed by ``kaggle_id``."""
    totals = aggregate_ratings(get_latest_ratings(ratings), "movie_id")
    return totals.withColumnRenamed("movie_id", "kaggle_id")


def summarize_ratings(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute each film's summary statistics from its rating histogram."""
    rating, count = col("rating"), col("count")
    mean = F.sum(rating * count) / F.sum(count)
    variance = greatest(
        F.sum(rating * rating * count) / F.sum(count) - mean * mean, lit(0.0)
    )
    statistics = (
        get_latest_ratings(ratings)
        .groupBy(col("movie_id").alias("kaggle_id"), "rating")
        .count()
        .groupBy("kaggle_id")
        .agg(
            F.sum(count).alias("n_ratings"),
            mean.alias("mean_rating"),
            when(F.count("*") > 1, sqrt(variance))
            .otherwise(0.0)
            .alias("stddev_rating"),
            percentile(rating, 0.5, count).alias("median_rating"),
            F.max(struct(count, rating))["rating"].alias("mode_rating"),
        )
    )
    source_rating = when(col("vote_count") > 0, col("vote_average") / 2)
    return (
        films.join(statistics, "kaggle_id", "left")
        .select(
            "kaggle_id",
            "title",
            *statistics.columns[1:],
            source_rating.alias("source_rating")
        )
        .fillna(0, ["n_ratings"])
    )


def rank_top_films_by_genre(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rank the top films per genre by Bayesian average, which shrinks towards the global mean."""
    totals = materialize(aggregate_film_ratings(ratings))
    global_mean = totals.agg(F.sum("rating_sum") / F.sum("n_ratings")).scalar()
    weighted_rating = (col("rating_sum") + PRIOR_RATINGS * global_mean) / (
        col("n_ratings") + PRIOR_RATINGS
    )
    candidates = films.join(totals, "kaggle_id").select(
        explode(distinct_genres()).alias("genre"),
        "kaggle_id",
        "title",
        "n_ratings",
        weighted_rating.alias("weighted_rating"),
    )
    order_by = [desc("weighted_rating"), "kaggle_id"]
    top_films = top_per_group(
        candidates, ["genre"], order_by, FILMS_PER_GENRE, "film_rank"
    )
    return top_films.select("genre", "film_rank", *candidates.columns[1:])


def summarize_directors(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute each director's release date range, revenue and audience rating.

    A co-directed film counts in full for each of its directors.
    """
    revenue = when(col("revenue") > 0, col("revenue"))
    highest_grossing = F.min(when(revenue.isNotNull(), struct(-revenue, "kaggle_id")))
    return (
        films.join(aggregate_film_ratings(ratings), "kaggle_id", "left")
        .withColumn("person", explode(credited_people("director")))
        .groupBy("person")
        .agg(
            F.count("*").alias("n_films"),
            F.min("release_date").alias("first_release"),
            F.max("release_date").alias("last_release"),
            F.sum(revenue).alias("total_revenue"),
            highest_grossing["kaggle_id"].alias("top_kaggle_id"),
            zeroifnull(F.sum("n_ratings")).alias("n_ratings"),
            (F.sum("rating_sum") / F.sum("n_ratings")).alias("mean_rating"),
        )
    )


def film_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each catalogue film's ratings alongside the metadata source's average vote."""
    return summarize_ratings(read_films(spark, data_dir), read_ratings(spark, data_dir))


def top_films_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-rated catalogue films per genre, smoothing scores with few ratings."""
    return rank_top_films_by_genre(
        read_films(spark, data_dir), read_ratings(spark, data_dir)
    )


def director_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all three sources into one row per director."""
    return summarize_directors(
        read_films(spark, data_dir), read_ratings(spark, data_dir)
    )
