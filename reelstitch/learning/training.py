"""Shared training helpers: a split by release date, and linear models as column expressions.

MLlib fits the coefficients on the cluster. Inference is then plain arithmetic in generated code.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    col,
    exp,
    explode,
    lit,
    when,
    zeroifnull,
)

# Films released on or after this date are held out as the test set.
FIRST_TEST_RELEASE = date(2015, 1, 1)

REGULARISATION = 1e-3

# MLlib overestimates feature variance given a few heavily weighted rows, so aggregated examples
# are split into up to roughly this many rows.
MAX_WEIGHTED_EXAMPLES = 100_000


def split_by_release(has_label: Column, unlabelled_split: str) -> Column:
    """Assign labelled films to ``test`` if recent, else ``training``; others `unlabelled_split`."""
    labelled_split = when(col("release_date") >= FIRST_TEST_RELEASE, "test").otherwise(
        "training"
    )
    return (
        when(has_label, labelled_split).otherwise(unlabelled_split).alias("split_name")
    )


def is_training() -> Column:
    return col("split_name") == "training"


def _assemble_features(features: Sequence[Column | str]) -> Column:
    return array_to_vector(array(*features).cast("array<double>")).alias("features")


def _weighted_sum(model, features: Sequence[str]) -> Column:
    weights = model.coefficients.toArray().tolist()
    terms = (weight * col(name) for name, weight in zip(features, weights))
    return sum(terms, lit(model.intercept))


def fit_least_squares(
    examples: DataFrame, features: Sequence[str], target: Column, weight: Column
) -> Column:
    """Fit a weighted ridge regression in one pass and return its prediction expression."""
    estimator = LinearRegression(
        solver="normal", regParam=REGULARISATION, weightCol="weight"
    )
    train_df = examples.select(
        _assemble_features(features), target.alias("label"), weight.alias("weight")
    )
    return _weighted_sum(estimator.fit(train_df), features)


def build_weighted_examples(example_counts: DataFrame) -> DataFrame:
    """Expand materialized counts to a bounded number of rows whose ``weight`` sums to ``count``."""
    (total,) = example_counts.agg(zeroifnull(F.sum("count"))).first()
    n_copies = ceil(col("count") / max(total / MAX_WEIGHTED_EXAMPLES, 1))
    weights = array_repeat(col("count") / n_copies, n_copies.cast("int"))
    return example_counts.withColumn("weight", explode(weights)).drop("count")


def fit_match_probability(
    examples: DataFrame,
    features: Sequence[str],
    is_match: Column,
    weight: Column | float = 1.0,
) -> Column:
    """Fit a logistic regression and return its match probability expression.

    A feature value of 1 means full agreement. Two prior examples, an all-ones match and an
    all-zeros non-match, keep the model defined when the examples are few or all of one class.
    """
    prior = examples.sparkSession.range(2, numPartitions=1)
    label = is_match.cast("double").alias("label")
    train_df = examples.select(
        _assemble_features(features), label, lit(weight).alias("weight")
    ).union(
        prior.select(
            _assemble_features(["id"] * len(features)),
            col("id").cast("double"),
            lit(1.0),
        )
    )
    estimator = LogisticRegression(
        regParam=REGULARISATION, maxIter=25, tol=1e-4, weightCol="weight"
    )
    return 1 / (1 + exp(-_weighted_sum(estimator.fit(train_df), features)))
