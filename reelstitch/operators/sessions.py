"""Sessionize events, and merge sessions that are bridged by later events.

A session is a row with a key, its ``first`` and ``last`` times in seconds, and columns to sum.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor


def _aggregate_sessions(
    df: DataFrame, key: str, subkey: str, metrics: Sequence[str]
) -> DataFrame:
    bounds = [F.min("first").alias("first"), F.max("last").alias("last")]
    sums = [F.sum(name).alias(name) for name in metrics]
    return df.groupBy(key, subkey).agg(*bounds, *sums).drop(subkey)


def build_session_fragments(
    events: DataFrame, key: str, time_column: str, max_gap: int, metrics: Sequence[str]
) -> DataFrame:
    """Pre-aggregate events into `max_gap`-second buckets, which cannot span a session boundary.

    The aggregation runs map-side and reduces even the hottest key to one row per time bucket.
    """
    seconds = col(time_column)
    bucketed = events.withColumns(
        {"first": seconds, "last": seconds, "_stretch": floor(seconds / max_gap)}
    )
    return _aggregate_sessions(bucketed, key, "_stretch", metrics)


def merge_sessions(
    fragments: DataFrame, key: str, max_gap: int, metrics: Sequence[str]
) -> DataFrame:
    """Merge each key's fragments or sessions that overlap or are at most `max_gap` apart."""
    window = Window.partitionBy(key).orderBy("first", "last")
    max_prior_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = fragments.withColumn(
        "_after_break", col("first") - max_prior_end > max_gap
    )
    sessionized = flagged.withColumn("_session", count_if("_after_break").over(window))
    return _aggregate_sessions(sessionized, key, "_session", metrics)
