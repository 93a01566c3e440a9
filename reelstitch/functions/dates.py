"""Parse dates from free text and convert epoch seconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    regexp_substr,
    try_to_date,
    when,
    year,
)

MONTH_NAMES = "January|February|March|April|May|June|July|August|September|October|November|December"

# Supported date formats, in order of precedence when several match at the same position.
# Days below 10 do not match, so those dates fall back to month or year precision.
DATE_PATTERNS = {
    "full": rf"(?:{MONTH_NAMES})\s[123][0-9],\s[0-9]{{4}}",
    "numeric": r"[0-9]{4}.[01][0-9].[123][0-9]",
    "month": rf"(?:{MONTH_NAMES})\s[0-9]{{4}}",
    "year": r"[0-9]{4}",
}

# The first second of the year 1 and the last second of the year 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

SECONDS_PER_DAY = 86_400


def extract_date_token(text: Column) -> Column:
    """Extract the first substring that matches a supported date format, or null if none does."""
    return regexp_substr(text, lit("(?Ud)" + "|".join(DATE_PATTERNS.values())))


def _starts_with_month_name(token: Column) -> Column:
    return F.ascii(token) > ord("9")


def detect_date_format(token: Column) -> Column:
    """Return the ``DATE_PATTERNS`` key for a date token's format."""
    text_format = when(token.contains(","), "full").otherwise("month")
    length = F.length(token)
    return (
        when(_starts_with_month_name(token), text_format)
        .when(length > 4, "numeric")
        .when(length == 4, "year")
    )


def parse_date_token(token: Column) -> Column:
    """Parse a date token, defaulting a missing month or day to 1. Return null if invalid."""
    text_date = try_to_date(regexp_replace(token, r"(?U)\s", " "), "MMMM [d, ]yyyy")
    numeric_date = regexp_replace(token, "(?s)^(.{4}).(.{2}).", "$1-$2-").try_cast(
        "date"
    )
    is_year_zero = token.startswith("0000") | token.endswith("0000")
    return (
        when(is_year_zero, None)
        .when(_starts_with_month_name(token), text_date)
        .otherwise(numeric_date)
    )


def is_valid_epoch(seconds: Column) -> Column:
    """Check whether epoch seconds fall within the years 1 to 9999."""
    return seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to UTC timestamp_ntz in any session time zone; null if out of range."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return when(is_valid_epoch(seconds), epoch + seconds.cast("interval second"))


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date. Assumes the input is within the valid range."""
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).try_cast("int"))


def decade(date_col: Column) -> Column:
    """Return the first year of a date's decade."""
    return year(date_col) - year(date_col) % 10
