"""Read, cast and audit the metadata export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from reelstitch.functions.casts import decimal_number, iso_date, whole_number
from reelstitch.operators.normalize import StrictCasts
from reelstitch.operators.quality import (
    find_out_of_domain_rows,
    profile_columns,
    find_duplicate_keys,
)
from reelstitch.operators.tables import filter_flag_and_drop, is_true
from reelstitch.sources.csv_records import scan_csv_text, split_csv_records
from reelstitch.sources.quarantine import ValidationResult, split_by_reason
from reelstitch.sources.tables import METADATA_FIELDS, read_table

ADULT, NOT_ADULT = "True", "False"

CASTS = StrictCasts(
    {
        "budget": whole_number,
        "popularity": decimal_number,
        "release_date": iso_date,
        "revenue": decimal_number,
        "runtime": decimal_number,
        "vote_average": decimal_number,
        "vote_count": decimal_number,
    },
    required={"budget"},
)

# In rows read directly from CSV, the id is also a string and needs a cast.
CSV_CASTS = StrictCasts({"id": whole_number, **CASTS.converters}, CASTS.required)


def is_not_adult() -> Column:
    """Check whether a raw row is flagged as non-adult; false for a corrupt or null flag."""
    return is_true(col("adult") == NOT_ADULT)


def filter_non_adult(raw: DataFrame) -> DataFrame:
    """Keep non-adult rows and drop the flag. Excluded rows are never cast, so they cannot fail."""
    return filter_flag_and_drop(raw, "adult", NOT_ADULT)


def split_metadata_lines(lines: DataFrame) -> ValidationResult:
    """Parse the metadata record in each row's ``csv_text`` into string columns."""
    return split_by_reason(
        split_csv_records(lines, "csv_text", METADATA_FIELDS), lines.columns
    )


def scan_metadata_csv(spark: SparkSession, path: str) -> ValidationResult:
    """Read metadata CSV files with headers into string columns, regardless of column order."""
    return split_by_reason(
        scan_csv_text(spark, path, METADATA_FIELDS), ["source_file", "csv_text"]
    )


def read_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of `clean_metadata` as a lazy plan for downstream jobs."""
    return CASTS.accepted(
        filter_non_adult(read_table(spark, data_dir, "film_metadata"))
    )


def clean_metadata(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return the non-adult metadata rows whose numeric and date casts all succeed.

    Invalid rows are quarantined with their failing columns, or fail the job if `strict` is set.
    """
    non_adult = filter_non_adult(read_table(spark, data_dir, "film_metadata"))
    result = ValidationResult(
        CASTS.accepted(non_adult, stop_on_failure=strict), CASTS.rejected(non_adult)
    )
    return result.keeping_quarantine("film_metadata", output_dir)


def ingest_metadata_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incremental metadata records into named string columns without casting or filtering.

    Over-long records are quarantined. Use `scan_metadata_csv` for files with headers.
    """
    records = split_metadata_lines(read_table(spark, data_dir, "metadata_lines"))
    return records.keeping_quarantine("metadata_lines", output_dir).drop("csv_text")


def audit_adult_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose adult flag is neither True nor False, indicating a malformed record."""
    raw = read_table(spark, data_dir, "film_metadata")
    corrupt = find_out_of_domain_rows(raw, "adult", [ADULT, NOT_ADULT])
    return corrupt.select(
        "line_no", "adult", "id", "imdb_id", "budget", "release_date", "title"
    )


def audit_metadata_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every value that fails to cast, and whether its row would otherwise be loaded."""
    return CASTS.failures(read_table(spark, data_dir, "film_metadata")).select(
        "line_no",
        "column_name",
        "raw_value",
        "reason",
        is_not_adult().alias("blocks_load"),
    )


def metadata_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values and numeric range of each raw metadata column."""
    return profile_columns(
        read_table(spark, data_dir, "film_metadata"), METADATA_FIELDS
    )


def duplicate_metadata_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in the cleaned metadata, which cause join fan-out.

    If an id has only one version, its rows are exact duplicates.
    """
    return find_duplicate_keys(
        read_metadata(spark, data_dir), ["id", "imdb_id"], "line_no"
    )
