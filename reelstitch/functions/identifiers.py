"""Extract IMDb title IDs from links."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_substr

# The seven-digit title ID used as the join key between sources, and the untruncated ID.
TITLE_ID_PATTERN = "tt[0-9]{7}"
FULL_TITLE_ID_PATTERN = "tt[0-9]{7,}"


def extract_identifier(link: Column, pattern: str = TITLE_ID_PATTERN) -> Column:
    """Extract the first ID in a link, or null. The default pattern truncates to seven digits."""
    return regexp_substr(link, lit(pattern))
