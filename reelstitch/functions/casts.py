"""Strict casts that return null for malformed strings.

Spark's built-in casts are too lenient for ingestion: they accept "NaN", "1.5d" and tabs around
a number, and parse "1999" as a date. These casts ignore only leading and trailing ASCII spaces.
"""

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    lit,
    lpad,
    nullif,
    regexp_extract,
    when,
)

from reelstitch.functions.dates import MONTH_NAMES

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

ISO_FORMAT = "yyyy-MM-dd"

# Supported date format fields and the regex for each.
_DATE_FIELDS = {
    "yyyy": "[0-9]{4}",
    "MMMM": MONTH_NAMES,
    "MM": "[0-9]{2}",
    "M": "[1-9][0-9]?",
    "dd": "[0-9]{2}",
    "d": "[1-9][0-9]?",
}


def _cast_matching(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"^ *+{pattern} *+\z"), text.try_cast(data_type))


def whole_number(text: Column) -> Column:
    """Parse an optional sign followed by ASCII digits as a 64-bit integer."""
    return _cast_matching(text, INTEGER_PATTERN, "bigint")


def finite_or_null(number: Column) -> Column:
    """Replace positive infinity (double overflow) with null. Assumes non-negative input."""
    return nullif(number, lit(math.inf))


def decimal_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent as a double."""
    is_finite = F.abs(text.try_cast("double")) < math.inf
    return when(is_finite, _cast_matching(text, DECIMAL_PATTERN, "double"))


def iso_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _cast_matching(text, ISO_DATE_PATTERN, "date")


def parse_formatted_date(text: Column, date_format: str) -> Column:
    """Parse a valid calendar date in a format such as ``dd/MM/yyyy`` or ``MMMM d, yyyy``."""
    if date_format == ISO_FORMAT:
        return iso_date(text)
    parts = re.split("(y+|M+|d+)", date_format)
    separators, fields = parts[::2], parts[1::2]
    if sorted(field[0] for field in fields) != list(
        "Mdy"
    ) or not _DATE_FIELDS.keys() >= {*fields}:
        raise ValueError(
            f"{date_format} needs a year, month and day of {', '.join(_DATE_FIELDS)}"
        )
    groups = (
        f"{re.escape(sep)}({_DATE_FIELDS[field]})"
        for sep, field in zip(separators, fields)
    )
    pattern = rf"^ *+{''.join(groups)}{re.escape(separators[-1])} *+\z"
    values = {
        field[0]: regexp_extract(text, pattern, n) for n, field in enumerate(fields, 1)
    }
    if "MMMM" in fields:
        values["M"] = array_position(lit(MONTH_NAMES.split("|")), values["M"]).cast(
            "string"
        )
    return iso_date(
        concat_ws("-", values["y"], *(lpad(values[key], 2, "0") for key in "Md"))
    )


NUMBER_CASTS = {"bigint": whole_number, "double": decimal_number}
