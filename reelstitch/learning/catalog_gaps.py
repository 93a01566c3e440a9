"""Impute revenues and genres missing from both sources, holding out recent films for evaluation."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    mode,
    when,
    zeroifnull,
)

from reelstitch.functions.text import words
from reelstitch.learning.training import (
    fit_least_squares,
    is_training,
    split_by_release,
)
from reelstitch.operators.dedup import dedup_keep_first
from reelstitch.operators.joins import lookup_join
from reelstitch.plans.catalog.reconcile import read_films
from reelstitch.plans.catalog.unfold import first_attribute_name
from reelstitch.workspace import materialize, materialize_and_release

# Smaller budgets are parsing errors, such as "$1.234", and are treated as missing.
MIN_PLAUSIBLE_BUDGET = 1000

MIN_WORD_COUNT = 3
WORD_SMOOTHING = 0.5


def _build_revenue_features() -> dict[str, Column]:
    def log_if_above(name: str, threshold: float = 0) -> Column:
        return when((col(name) > threshold) & (col(name) < math.inf), log(name))

    log_budget = log_if_above("budget", MIN_PLAUSIBLE_BUDGET)
    features = {
        "budget": log_budget,
        "popularity": log_if_above("popularity"),
        "votes": log_if_above("vote_count"),
        "runtime": log_if_above("runtime"),
        "vote": when(col("vote_average").between(0.1, 10), col("vote_average")),
    }
    # When the budget is missing, use popularity and vote count as proxies for production size.
    for name in ("popularity", "votes"):
        features[f"unbudgeted_{name}"] = when(log_budget.isNull(), features[name])
    values = {f"{name}_value": zeroifnull(value) for name, value in features.items()}
    null_flags = {
        f"{name}_unknown": value.isNull().cast("int")
        for name, value in features.items()
    }
    return values | null_flags


def estimate_revenue(films: DataFrame) -> DataFrame:
    """Estimate revenue with a log-scale regression on budget, popularity, runtime and votes.

    A second fit downweights outliers with large residuals, such as incorrectly parsed amounts.
    """
    features = _build_revenue_features()
    revenue = when(col("revenue") > 0, col("revenue"))
    dataset = materialize(
        films.withColumns(features).select(
            "kaggle_id",
            split_by_release(revenue.isNotNull(), "missing"),
            revenue.alias("revenue"),
            *features,
        )
    )
    training = dataset.filter(is_training() & (col("revenue") < math.inf))
    target = log("revenue")
    min_target, max_target = training.agg(F.min(target), F.max(target)).first()
    estimate = lit(min_target).cast("double")
    if min_target != max_target:
        initial_fit = fit_least_squares(
            training, list(features), target, weight=lit(1.0)
        )
        sample_weight = 1 / (1 + F.pow(target - initial_fit, 2))
        weighted_fit = fit_least_squares(
            training, list(features), target, weight=sample_weight
        )
        estimate = least(greatest(weighted_fit, lit(min_target)), lit(max_target))
    return dataset.filter(~is_training()).select(
        "kaggle_id", "split_name", "revenue", exp(estimate).alias("estimated_revenue")
    )


def _select_informative_words(training: DataFrame) -> DataFrame:
    """Select genre-dependent words with a chi-squared test and return their ``count`` per genre."""
    counts = materialize(
        training.select("genre", explode("words").alias("word"))
        .groupBy("genre", "word")
        .count()
    )
    genre_totals = counts.groupBy("genre").agg(F.sum("count").alias("n_in_genre"))
    n_genres, n_words = genre_totals.agg(count("*"), F.sum("n_in_genre")).first()
    word_count = F.sum("count")
    chi_squared = (
        F.sum(F.pow("count", 2) / col("n_in_genre")) * n_words / word_count - word_count
    )
    critical_value = n_genres - 1 + 1.5 * math.sqrt(2 * n_genres)
    informative_words = (
        lookup_join(counts, genre_totals, ["genre"])
        .groupBy("word")
        .agg(when(word_count >= MIN_WORD_COUNT, chi_squared).alias("chi_squared"))
        .filter(col("chi_squared") > critical_value)
    )
    return materialize_and_release(
        counts.join(informative_words, "word", "left_semi"), counts
    )


def _predict_top_genres(training: DataFrame, to_predict: DataFrame) -> DataFrame:
    """Return each film's most likely genre among those it shares an informative word with."""
    counts = _select_informative_words(training)
    vocab_size = counts.select("word").distinct().count()
    genres = training.groupBy("genre").agg(log(count("*")).alias("prior"))
    unseen_log_prob = log(
        WORD_SMOOTHING / (F.sum("count") + WORD_SMOOTHING * vocab_size)
    )
    genres = genres.join(
        counts.groupBy("genre").agg(unseen_log_prob.alias("unused")), "genre"
    )

    # Score every word as unseen in the genre, then join to add the gain for observed words.
    tokens = to_predict.select("kaggle_id", explode("words").alias("word"))
    doc_lengths = tokens.join(counts, "word", "left_semi").groupBy("kaggle_id").count()
    gain = F.sum(log1p(col("count") / WORD_SMOOTHING)).alias("gain")
    gains = tokens.join(counts, "word").groupBy("kaggle_id", "genre").agg(gain)
    scored = lookup_join(gains, genres, ["genre"], "inner").join(
        doc_lengths, "kaggle_id"
    )
    log_score = col("prior") + col("count") * col("unused") + col("gain")
    top_genres = dedup_keep_first(
        scored, ["kaggle_id"], [F.round(log_score, 9).desc(), "genre"]
    )
    return top_genres.select("kaggle_id", col("genre").alias("likeliest"))


def predict_genres(films: DataFrame) -> DataFrame:
    """Predict the main genre with naive Bayes on informative words in the overview and tagline.

    Word weights are kept in a DataFrame. Films with no informative words fall back to the most
    frequent genre.
    """
    dataset = materialize(
        films.withColumn("genre", first_attribute_name("genres")).select(
            "kaggle_id",
            split_by_release(col("genre").isNotNull(), "missing"),
            "genre",
            concat_ws(" ", "overview", "tagline").alias("text"),
        )
    ).withColumn("words", words(col("text")))
    training = dataset.filter(is_training())
    to_predict = dataset.filter(~is_training())
    (most_frequent_genre,) = training.agg(mode("genre", deterministic=True)).first()
    prediction = coalesce("likeliest", lit(most_frequent_genre)).alias(
        "predicted_genre"
    )
    predictions = to_predict.join(
        _predict_top_genres(training, to_predict), "kaggle_id", "left"
    )
    return predictions.select("kaggle_id", "split_name", "genre", prediction)


def estimate_missing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue for films missing it and for a holdout set of recent films."""
    return estimate_revenue(read_films(spark, data_dir))


def predict_missing_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the main genre for films missing it and for a holdout set of recent films."""
    return predict_genres(read_films(spark, data_dir))
