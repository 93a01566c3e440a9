"""Parse running times from free text."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, when

from reelstitch.functions.casts import finite_or_null

# Matches hours with optional minutes ("1h 42m") or minutes only ("102 min").
DURATION_PATTERN = r"(?U)(?<![0-9])[0-9]++\s*+(?:ho?u?r?s?\s*+[0-9]*+|m)"


def extract_duration_token(text: Column) -> Column:
    """Extract the first duration. Return an empty string for no match and null for null input."""
    return regexp_extract(text, DURATION_PATTERN, 0)


def parse_duration_token(token: Column) -> Column:
    """Convert a duration token to minutes. Return 0 for an empty token and null on overflow."""
    leading, trailing = (
        coalesce(regexp_extract(token, pattern, 1).try_cast("double"), lit(0.0))
        for pattern in ("^([0-9]+)", "[^0-9]([0-9]+)")
    )
    minutes = when(token.contains("h"), 60 * leading + trailing).when(
        token.isNotNull(), leading
    )
    return finite_or_null(minutes)
