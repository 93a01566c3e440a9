"""Point-in-time join of ratings to film metadata, excluding later corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelstitch.operators.ordering import OrderedGroups, sum_preceding
from reelstitch.plans.metadata.changes import (
    TRACKED_COLUMNS,
    read_versions,
    build_validity_periods,
)
from reelstitch.plans.ratings.cleaning import (
    parse_rating_lines,
    read_ratings,
    filter_valid_ratings,
)
from reelstitch.sources.tables import read_table
from reelstitch.workspace import materialize

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")


def join_versions_as_of(ratings: DataFrame, periods: DataFrame) -> DataFrame:
    """Left-join distinct ratings to the film metadata version that was valid at rating time.

    Ratings and version starts are unioned into one timeline per film, where the running count of
    starts gives each rating's version number. This avoids a many-to-many join explosion for films
    with many ratings and versions.
    """
    version_starts = periods.select("id", "valid_from").toDF("movie_id", "rated_at")
    events = ratings.unionByName(version_starts, allowMissingColumns=True)
    # Version starts have a null user_id, so they sort before ratings with the same timestamp.
    is_start = col("user_id").isNull()
    timeline = OrderedGroups(["movie_id"], ["rated_at", "user_id", "rating"])
    versioned = timeline.scan(
        events, n_started=sum_preceding(is_start.cast("int"))
    ).filter(~is_start)
    join_condition = (
        (col("movie_id") == col("id"))
        & (col("n_started") == col("version_no"))
        & (col("valid_to").isNull() | (col("rated_at") < col("valid_to")))
    )
    joined = versioned.join(periods, join_condition, "left")
    return joined.select(*ratings.columns, "version_no", *TRACKED_COLUMNS)


def ratings_as_of_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct valid rating with its film's metadata as of the rating time."""
    parsed = parse_rating_lines(read_table(spark, data_dir, "rating_lines")).accepted
    snapshot, incremental = (
        filter_valid_ratings(ratings).select(*RATING_COLUMNS)
        for ratings in (read_ratings(spark, data_dir), parsed)
    )
    periods = materialize(build_validity_periods(read_versions(spark, data_dir)))
    return join_versions_as_of(snapshot.union(incremental).distinct(), periods)
