"""Distinct rater counts and heavy hitters, using aggregates that stay small under data skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
)

from reelstitch.functions.sketches import distinct_sketch
from reelstitch.operators.joins import lookup_join
from reelstitch.plans.ratings.cleaning import read_ratings, filter_valid_ratings

# A heavy hitter accounts for at least 1/N of a year's ratings, where N is this value.
HEAVY_HITTER_SHARE_DENOMINATOR = 500


def estimate_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Estimate distinct raters per film and year; totals merge HLL sketches to avoid a rescan."""
    return (
        filter_valid_ratings(ratings)
        .groupBy("movie_id", "rated_year")
        .agg(count("*").alias("n_rows"), distinct_sketch(col("user_id")).alias("users"))
        .cube("movie_id", "rated_year")
        .agg(
            F.sum("n_rows").alias("n_ratings"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )


def find_heavy_hitters(ratings: DataFrame) -> DataFrame:
    """Return the films with a large share of each year's ratings.

    Counts are exact because they benefit from map-side aggregation just as a sketch would.
    """
    counts = filter_valid_ratings(ratings).groupBy("rated_year", "movie_id").count()
    # Safe to broadcast: valid ratings span at most 9999 years.
    yearly_totals = broadcast(
        counts.groupBy("rated_year").agg(F.sum("count").alias("n_year"))
    )
    return (
        lookup_join(counts, yearly_totals, ["rated_year"], "inner")
        .filter(col("count") * HEAVY_HITTER_SHARE_DENOMINATOR >= col("n_year"))
        .select(
            "rated_year", "movie_id", "n_year", col("count").alias("approx_ratings")
        )
    )


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct raters per film and year; null marks a total over films or years."""
    return estimate_distinct_raters(read_ratings(spark, data_dir))


def heavy_hitter_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films that account for at least 0.2% of a year's ratings."""
    return find_heavy_hitters(read_ratings(spark, data_dir))
