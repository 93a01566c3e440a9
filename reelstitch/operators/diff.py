"""Differences between two versions of a keyed table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    greatest,
    size,
    struct,
    try_divide,
    when,
)

from reelstitch.operators.tables import is_true

RELATIVE_TOLERANCE = 1e-12


def _values_match(old: Column, new: Column, data_type: str) -> Column:
    if data_type != "double":
        return old.eqNullSafe(new)
    relative_diff = try_divide(F.abs(old - new), greatest(F.abs(old), F.abs(new)))
    return old.eqNullSafe(new) | is_true(relative_diff <= RELATIVE_TOLERANCE)


def find_changed_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return one row per key that was added, removed or changed.

    The ``old`` and ``new`` structs hold both versions, and ``changed_columns`` lists the columns
    that differ, in schema order. Comparisons are null-safe and allow rounding error in doubles.
    """
    before, after = col("old"), col("new")
    joined = old.select(key, struct("*").alias("old")).join(
        new.select(key, struct("*").alias("new")), key, "full"
    )
    in_both = before.isNotNull() & after.isNotNull()
    changed_cols = [
        when(in_both & ~_values_match(before[name], after[name], data_type), name)
        for name, data_type in old.dtypes
    ]
    change_type = (
        when(in_both, "changed").when(before.isNull(), "added").otherwise("removed")
    )
    compared = joined.withColumns(
        {
            "change_type": change_type,
            "changed_columns": array_compact(array(*changed_cols)),
        }
    )
    return compared.filter(~in_both | (size("changed_columns") > 0))
