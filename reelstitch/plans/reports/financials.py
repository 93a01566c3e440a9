"""Budget and revenue reports for catalogue films."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    size,
    struct,
    when,
)

from reelstitch.film_rules import SHARED_MEASURES
from reelstitch.functions.dates import decade
from reelstitch.operators.ordering import (
    OrderedGroups,
    flag_median_values,
    lag_value,
    sum_preceding,
)
from reelstitch.plans.catalog.reconcile import read_films
from reelstitch.plans.catalog.unfold import first_attribute_name, distinct_genres
from reelstitch.plans.ratings.cleaning import read_ratings
from reelstitch.plans.reports.audience import aggregate_film_ratings

PERCENTILES = (1, 25, 50, 75, 99)

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def aggregate_financials_by_genre_and_decade(films: DataFrame) -> DataFrame:
    """Compute totals and the exact median return per genre and decade, with all subtotals.

    Each film counts once per subtotal, whereas a cube would count it once for each of its genres.
    """
    keys = ["genre", "release_decade"]
    budget = col("budget")
    revenue = col("revenue")
    n_films = col("n_films")
    has_financials = (budget > 0) & (revenue > 0)
    decades = array(decade(col("release_date")), lit(None))
    by_return = (
        films.withColumn("genres", distinct_genres())
        .filter(col("release_date").isNotNull() & (size("genres") > 0))
        .withColumn("genre", explode(array_append("genres", None)))
        .withColumn("release_decade", explode(decades))
        .groupBy(*keys, when(has_financials, revenue / budget).alias("film_return"))
        .agg(
            count("*").alias("n_films"),
            count_if(has_financials).alias("n_priced"),
            F.sum(when(has_financials, budget)).alias("budget"),
            F.sum(when(has_financials, revenue)).alias("revenue"),
        )
    )
    return (
        flag_median_values(by_return, keys, "film_return", "n_priced")
        .groupBy(*keys)
        .agg(
            F.sum(n_films).alias("n_films"),
            F.sum("n_priced").alias("n_priced"),
            F.sum(budget).alias("total_budget"),
            F.sum(revenue).alias("total_revenue"),
            avg(when(col("is_middle"), col("film_return"))).alias("median_return"),
        )
    )


def compare_sequel_returns(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compare each film with the previous release in its collection, excluding undated films."""
    collection_films = (
        films.withColumn(
            "collection_name", first_attribute_name("belongs_to_collection")
        )
        .dropna(subset=["collection_name", "release_date"])
        .join(aggregate_film_ratings(ratings), "kaggle_id", "left")
        .select(
            "kaggle_id",
            "collection_name",
            "release_date",
            when(col("revenue") > 0, col("revenue")).alias("revenue"),
            (col("rating_sum") / col("n_ratings")).alias("mean_rating"),
        )
    )
    in_release_order = OrderedGroups(["collection_name"], ["release_date", "kaggle_id"])
    return in_release_order.scan(
        collection_films,
        n_earlier=sum_preceding(lit(1)),
        prequel=lag_value(struct("release_date", "revenue", "mean_rating")),
    ).select(
        "kaggle_id",
        "collection_name",
        (col("n_earlier") + 1).cast("int").alias("instalment"),
        "mean_rating",
        col("prequel.mean_rating").alias("previous_rating"),
        datediff("release_date", "prequel.release_date").alias("gap_days"),
        (col("revenue") / col("prequel.revenue")).alias("revenue_ratio"),
    )


def estimate_measure_quantiles(films: DataFrame) -> DataFrame:
    """Estimate quantiles of runtime, budget and revenue per decade, using positive values only."""
    keys = ["measure_name", "release_decade"]
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    estimates = map_from_arrays(lit(list(PERCENTILES)), "estimates")
    return (
        films.withColumn("release_decade", decade(col("release_date")))
        .unpivot("release_decade", list(SHARED_MEASURES), "measure_name", "value")
        .filter(col("value") > 0)
        .groupBy(*keys)
        .agg(
            count("*").alias("n_values"),
            percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select(
            *keys, "n_values", explode(estimates).alias("percent_point", "estimate")
        )
        .select(*keys, "percent_point", "n_values", "estimate")
    )


def genre_decade_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report budgets, revenues and returns by genre and decade; a null key marks a subtotal."""
    return aggregate_financials_by_genre_and_decade(read_films(spark, data_dir))


def collection_sequel_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each film of a collection with its predecessor in revenue and audience rating."""
    return compare_sequel_returns(
        read_films(spark, data_dir), read_ratings(spark, data_dir)
    )


def approx_catalog_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of reconciled measures per decade, to spot implausible parsed values."""
    return estimate_measure_quantiles(read_films(spark, data_dir))
