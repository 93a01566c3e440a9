"""Accessors for cells, the variant values of a semi-structured record.

A missing key yields SQL null, while a key set to JSON null yields a variant null. The distinction
lets rules check whether a key is present. Every function here maps both to SQL null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    is_variant_null,
    schema_of_variant,
    when,
)

RECORD_TYPE = "map<string,variant>"


def cell_kind(cell: Column) -> Column:
    """Classify the cell's type as ``string``, ``list`` or ``other``."""
    json_type = schema_of_variant(cell)
    return (
        when(json_type == "STRING", "string")
        .when(json_type.startswith("ARRAY"), "list")
        .when(json_type != "VOID", "other")
    )


def cell_items(cell: Column) -> Column:
    """Return a list's non-null elements as strings; wrap other values in a one-element array."""
    items = coalesce(cell.try_cast("array<string>"), array(cell.try_cast("string")))
    return when(cell.isNotNull() & ~is_variant_null(cell), array_compact(items))


def cell_text(cell: Column) -> Column:
    """Return the cell's items as a space-separated string."""
    return coalesce(
        array_join(cell.try_cast("array<string>"), " "), cell.try_cast("string")
    )


def string_value(cell: Column) -> Column:
    """Return the cell's value if it is a string, otherwise null."""
    return when(schema_of_variant(cell) == "STRING", cell.try_cast("string"))
