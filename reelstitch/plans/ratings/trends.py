"""Rating trends over time.

Ratings are pre-aggregated per film and day or month before any window function runs, so a film's
window partition has one row per calendar period regardless of its rating volume.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    explode,
    isnotnull,
    lit,
    month,
    sequence,
    trunc,
    year,
    zeroifnull,
)

from reelstitch.plans.ratings.cleaning import (
    is_valid_rating,
    read_ratings,
    filter_valid_ratings,
    with_rating_times,
)
from reelstitch.sources.tables import RATING_FIELDS

BURST_MIN_RATINGS = 20
BURST_FACTOR = 10
BASELINE_DAYS = 28


def aggregate_ratings(ratings: DataFrame, *keys: str) -> DataFrame:
    """Compute the rating count ``n_ratings`` and sum ``rating_sum`` for each group."""
    return ratings.groupBy(*keys).agg(
        count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum")
    )


def aggregate_monthly_ratings(ratings: DataFrame) -> DataFrame:
    """Count and sum valid ratings per film and rating month."""
    with_month = filter_valid_ratings(ratings).withColumn(
        "rated_month", trunc("rated_on", "month")
    )
    return aggregate_ratings(with_month, "movie_id", "rated_month")


def compute_monthly_trend(ratings: DataFrame) -> DataFrame:
    """Compute each film's monthly and cumulative count and mean, and its previous-month count."""
    month_number = year("rated_month") * 12 + month("rated_month")
    monthly_totals = aggregate_monthly_ratings(ratings).withColumn(
        "month_number", month_number
    )
    film_window = Window.partitionBy("movie_id").orderBy("month_number")
    n_to_date = F.sum("n_ratings").over(film_window)
    n_previous_month = F.sum("n_ratings").over(film_window.rangeBetween(-1, -1))
    return monthly_totals.select(
        "movie_id",
        "rated_month",
        "n_ratings",
        (col("rating_sum") / col("n_ratings")).alias("mean_rating"),
        n_to_date.alias("n_to_date"),
        (F.sum("rating_sum").over(film_window) / n_to_date).alias("mean_to_date"),
        zeroifnull(n_previous_month).alias("n_previous_month"),
    )


def detect_burst_days(ratings: DataFrame) -> DataFrame:
    """Find days when a film's deduplicated rating count far exceeds its trailing daily average.

    Few days reach the minimum count, so the baseline is computed only for those that do.
    """
    deduplicated = (
        ratings.filter(is_valid_rating()).select(*RATING_FIELDS.values()).distinct()
    )
    # Spark would infer this filter on only one side of the join, preventing shuffle reuse.
    with_dates = with_rating_times(deduplicated).filter(isnotnull("rated_on"))
    daily = aggregate_ratings(with_dates, "movie_id", "rated_on")
    n_ratings = col("n_ratings")
    n_baseline = zeroifnull("n_before")
    return (
        daily.filter(n_ratings >= BURST_MIN_RATINGS)
        .withColumn("days_back", explode(sequence(lit(1), lit(BASELINE_DAYS))))
        .withColumn("day", date_sub("rated_on", "days_back"))
        .join(
            daily.toDF("movie_id", "day", "n_before", "sum_before"),
            ["movie_id", "day"],
            "left",
        )
        .groupBy(*daily.columns)
        .agg(
            F.sum("n_before").alias("n_before"), F.sum("sum_before").alias("sum_before")
        )
        .filter(BASELINE_DAYS * n_ratings > BURST_FACTOR * n_baseline)
        .select(
            "movie_id",
            "rated_on",
            "n_ratings",
            n_baseline.alias("n_before"),
            (col("rating_sum") / n_ratings).alias("mean_rating"),
            (col("sum_before") / col("n_before")).alias("mean_before"),
        )
    )


def compute_delivery_lags(ratings: DataFrame) -> DataFrame:
    """Count ratings by delivery month and lag in days, with the cumulative share in each month."""
    by_lag = filter_valid_ratings(ratings).groupBy(
        trunc("delivered_on", "month").alias("delivered_month"),
        datediff("delivered_on", "rated_on").alias("lag_days"),
    )
    month_window = Window.partitionBy("delivered_month")
    total = F.sum("n_ratings")
    cumulative_share = total.over(month_window.orderBy("lag_days")) / total.over(
        month_window
    )
    return by_lag.agg(count("*").alias("n_ratings")).withColumn(
        "share_within", cumulative_share
    )


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each film's rating volume and running mean by month."""
    return compute_monthly_trend(read_ratings(spark, data_dir))


def rating_burst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes in rating volume, such as campaigns, that may distort a film's histogram."""
    return detect_burst_days(read_ratings(spark, data_dir))


def rating_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late ratings arrive, to help set the allowed lateness for daily aggregates."""
    return compute_delivery_lags(read_ratings(spark, data_dir))
