"""Top-N selection and deduplication per group.

Spark optimizes a limit on ``row_number`` into a partial group limit before the shuffle. Each map
task emits at most that many rows per key, so a hot key cannot overload a single reducer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the entire first row; nulls group like any other key value."""
    return top_per_group(df, keys, order_by, 1, "_position").drop("_position")
