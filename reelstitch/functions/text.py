"""Text normalization for titles, names and serialized lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
)


def plain_title(title: Column) -> Column:
    """Lowercase a title and strip any parenthesized suffix and non-alphanumerics; null if empty."""
    base_title = lower(substring_index(title, "(", 1))
    return nullif(regexp_replace(base_title, r"[^\p{L}\p{Nd}]+", ""), lit(""))


def trim_white_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return regexp_extract(text, r"(?Us)\S(?:.*\S)?", 0)


def text_shape(text: Column) -> Column:
    """Mask each run of digits with a single 9 and collapse each run of whitespace to one space."""
    return regexp_replace(regexp_replace(text, "[0-9]+", "9"), r"(?U)\s+", " ")


def words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)


def entry_names(list_text: Column) -> Column:
    """Extract non-empty names, in order, from text such as ``[{'id': 1, 'name': 'Drama'}]``."""
    names = regexp_extract_all(list_text, lit(r"""(?s)'name': (['"])(.*?)\1"""), 2)
    return array_remove(names, "")
