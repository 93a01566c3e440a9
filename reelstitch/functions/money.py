"""Parse dollar amounts from free text.

The patterns are anchored or possessive, so matching stays linear in the length of a cell.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, regexp_substr, when

from reelstitch.functions.casts import finite_or_null

# The two amount formats ("$21.5 million", "$1,234,567"), and range prefixes and citations to strip.
WORDED_AMOUNT_PATTERN = r"\$\s*+[0-9]++\.?[0-9]*+\s*+[mb]illi?on"
GROUPED_AMOUNT_PATTERN = r"\$\s*+[0-9]{1,3}(?:[,.][0-9]{3})+(?!\s[mb]illion)"
RANGE_START_PATTERN = r"(?md)^([^$\n]*+\$).*[-–—](?![a-z])"
CITATION_PATTERN = r"(?U)\[[0-9]++\]\s*+"

_AMOUNT_PATTERN = f"(?iU){WORDED_AMOUNT_PATTERN}|{GROUPED_AMOUNT_PATTERN}"


def collapse_money_ranges(text: Column) -> Column:
    """Reduce "$10–12 million" to its last bound, "$12 million".

    A line is cut from its first dollar sign to its last dash, unless that dash is inside a word.
    """
    return regexp_replace(text, RANGE_START_PATTERN, "$1")


def strip_citations(text: Column) -> Column:
    """Remove citation markers such as "[3]" and any whitespace after them."""
    return regexp_replace(text, CITATION_PATTERN, "")


def extract_money_token(text: Column) -> Column:
    """Extract the first amount in either format (case-insensitive), or null if there is none."""
    return regexp_substr(text, lit(_AMOUNT_PATTERN))


def parse_money_token(token: Column) -> Column:
    """Parse a money token as a double. Return null if ambiguous (multiple dots) or on overflow."""
    number = regexp_replace(token, "[^0-9.]", "").try_cast("double")
    scale = when(token.rlike("[mM]"), 1e6).when(token.rlike("[bB]"), 1e9).otherwise(1.0)
    return finite_or_null(number * scale)
