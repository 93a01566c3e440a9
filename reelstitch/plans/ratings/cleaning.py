"""Read ratings, convert their timestamps, and deduplicate to the latest per user and film."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct, when, year

from reelstitch.film_rules import RATING_SCALE
from reelstitch.functions.casts import NUMBER_CASTS
from reelstitch.functions.dates import epoch_to_date, epoch_to_timestamp, is_valid_epoch
from reelstitch.operators.normalize import StrictCasts
from reelstitch.operators.tables import is_true
from reelstitch.sources.csv_records import scan_csv_typed, split_csv_records
from reelstitch.sources.quarantine import ValidationResult, split_by_reason
from reelstitch.sources.store import TableStore
from reelstitch.sources.tables import RATING_FIELDS, read_table

FIELD_TYPES = {
    name: "double" if name == "rating" else "bigint" for name in RATING_FIELDS
}
CASTS = StrictCasts(
    {name: NUMBER_CASTS[data_type] for name, data_type in FIELD_TYPES.items()}
)


def convert_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``csv_text`` record into typed columns; malformed rows get a ``reason``."""
    records = split_csv_records(lines, "csv_text", list(RATING_FIELDS))
    return CASTS.convert(records).withColumnsRenamed(RATING_FIELDS)


def parse_rating_lines(lines: DataFrame) -> ValidationResult:
    """Split CSV lines into typed ratings and rejected lines, which keep their original values."""
    return split_by_reason(convert_rating_lines(lines), lines.columns)


def scan_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read ratings CSV files as typed columns; fail if a header lacks any of the four fields."""
    return scan_csv_typed(spark, path, FIELD_TYPES).withColumnsRenamed(RATING_FIELDS)


def is_valid_rating() -> Column:
    """Check for a user, a film, a valid timestamp and an in-range rating; null means invalid."""
    return (
        col("user_id").isNotNull()
        & col("movie_id").isNotNull()
        & col("rating").between(RATING_SCALE[0], RATING_SCALE[-1])
        & is_valid_epoch(col("rated_epoch"))
    )


def with_rating_times(ratings: DataFrame) -> DataFrame:
    """Add the UTC timestamp ``rated_at``, date ``rated_on`` and year ``rated_year``."""
    seconds = col("rated_epoch")
    day = when(is_valid_epoch(seconds), epoch_to_date(seconds))
    return ratings.withColumns(
        {
            "rated_at": epoch_to_timestamp(seconds),
            "rated_on": day,
            "rated_year": year(day),
        }
    )


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return valid ratings with time columns. The predicate is pushed down to the Parquet scan."""
    return with_rating_times(ratings.filter(is_valid_rating()))


def get_latest_ratings(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest valid rating per user and film, breaking ties by highest rating.

    `extra_aggs` are computed over all of that user's valid ratings of the film.
    """
    latest = F.max(struct("rated_epoch", "rating")).alias("latest")
    deduplicated = (
        ratings.filter(is_valid_rating())
        .groupBy("user_id", "movie_id")
        .agg(latest, *extra_aggs)
    )
    return deduplicated.select("*", "latest.*").drop("latest")


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ratings snapshot."""
    return read_table(spark, data_dir, "film_ratings")


def ingest_ratings_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incremental rating records, keeping nulls, duplicates and out-of-range ratings.

    Malformed records are quarantined. Use `scan_ratings_csv` for CSV files with headers.
    """
    ratings = parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    return ratings.keeping_quarantine("rating_lines", output_dir).drop("csv_text")


def typed_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every rating with its timestamp and a validity flag, partitioned by year.

    Each run overwrites ``<output_dir>/typed_ratings``.
    Each task writes its own rows for every year, avoiding a shuffle and skew from large years.
    """
    typed = with_rating_times(read_ratings(spark, data_dir)).select(
        "user_id",
        "movie_id",
        "rating",
        "rated_at",
        "delivered_on",
        is_true(is_valid_rating()).alias("is_valid"),
        "rated_year",
    )
    return TableStore(spark, output_dir).export("typed_ratings", typed, "rated_year")


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating, first rating timestamp and version count per user and film."""
    latest = get_latest_ratings(
        read_ratings(spark, data_dir),
        F.min("rated_epoch").alias("first_epoch"),
        count_distinct("rated_epoch", "rating").alias("n_versions"),
    )
    return latest.select(
        "user_id",
        "movie_id",
        "rating",
        epoch_to_timestamp(col("rated_epoch")).alias("rated_at"),
        epoch_to_timestamp(col("first_epoch")).alias("first_rated_at"),
        "n_versions",
    )
