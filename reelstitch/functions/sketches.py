"""Approximate distinct counts using mergeable HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

# 2**13 registers give a standard error near 1%; small sets use sparse mode and are nearly exact.
LOG_REGISTERS = 13


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type into a sketch."""
    # Hash first because hll_sketch_agg supports few types and ignores empty strings.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), LOG_REGISTERS)
