"""Equi-joins that keep partitions balanced when join keys are skewed."""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from reelstitch.operators.dedup import dedup_keep_first
from reelstitch.session import get_shuffle_partitions
from reelstitch.workspace import materialize, release

# Target number of join output rows per salt bucket ("lane") of a hot key.
JOINED_ROWS_PER_LANE = 100_000

# Expected matches per row of a hot key when both sides have duplicate keys.
MANY_TO_MANY = 200

# A hash table of this many narrow rows takes on the order of 100 MB.
MAX_HASH_JOIN_ROWS_PER_TASK = 2_000_000

# An aggregation task holds its rows in several hash tables and sort buffers at once.
GROUPED_ROWS_PER_TASK = 1_000_000


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_keys), reduce(operator.and_, conditions), how
    )
    return joined.drop(*right_keys.values())


def _suffix_shared_columns(
    left: DataFrame, right: DataFrame, key: str, suffixes: tuple[str, str]
) -> list[DataFrame]:
    shared_columns = (set(left.columns) & set(right.columns)) - {key}
    return [
        side.withColumnsRenamed(
            {name: name + suffix for name in sorted(shared_columns)}
        )
        for side, suffix in zip((left, right), suffixes)
    ]


def inner_join_suffixed(
    left: DataFrame, right: DataFrame, key: str, suffixes: tuple[str, str]
) -> DataFrame:
    """Perform a null-safe inner join, adding a per-side suffix to shared non-key columns."""
    return _null_safe_join(
        *_suffix_shared_columns(left, right, key, suffixes), [key], "inner"
    )


def join_first_rows(
    left: DataFrame,
    right: DataFrame,
    key: str,
    order_column: str,
    suffixes: tuple[str, str],
) -> DataFrame:
    """Join like `inner_join_suffixed`, keeping only the first left row per string key.

    The deduplication and the join use the same non-null surrogate key, so they share a
    partitioning and each side is shuffled only once.
    """
    surrogate_key = coalesce(concat(lit("="), key), lit(""))
    sides = _suffix_shared_columns(left, right, key, suffixes)
    left, right = (side.withColumn("_key", surrogate_key) for side in sides)
    deduplicated = dedup_keep_first(left, ["_key"], [order_column]).hint("merge")
    return deduplicated.join(right.drop(key), "_key").drop("_key")


def find_hot_values(df: DataFrame, column: str) -> list:
    """Return the values whose row count exceeds both one salt bucket and 0.1% of all rows."""
    threshold = max(JOINED_ROWS_PER_LANE, (n_rows := df.count()) / 1000)
    if n_rows <= threshold:
        return []
    hot_values = df.groupBy(column).count().filter(col("count") > threshold)
    return [value for value, _ in hot_values.collect()]


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe join against a lookup table that has one row per key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    A lookup that was just grouped by the key would skip its shuffle, leaving the hot key in one
    task. Null-safe equality hashes differently, which forces the shuffle and enables the split.
    """
    return _null_safe_join(df, lookup, keys, how)


def hint_hash_join_if_small(lookup: DataFrame, max_rows: int) -> DataFrame:
    """Hint a shuffle hash join if each partition of the narrow lookup table fits in memory."""
    is_small = max_rows <= MAX_HASH_JOIN_ROWS_PER_TASK * get_shuffle_partitions(
        lookup.sparkSession
    )
    return lookup.hint("shuffle_hash") if is_small else lookup


def fits_one_task(n_rows: int) -> bool:
    """Return whether `n_rows` narrow rows can be grouped in memory under any partitioning."""
    return n_rows <= GROUPED_ROWS_PER_TASK


def repartition_by_size(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Repartition for grouping, scaling the partition count to keep per-task memory bounded."""
    if fits_one_task(max_rows):
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(cores, math.ceil(max_rows / GROUPED_ROWS_PER_TASK)), *keys
    )


class SaltedTable:
    """A table with its hot keys salted across several buckets, reusable across joins.

    The constructor counts rows per key, so pass a DataFrame that is cheap to re-read. Use it when
    the same table is joined in every iteration, or when each row matches about `fan_out` rows,
    which adaptive query execution cannot predict.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], fan_out: int = 1):
        rows_per_bucket = math.ceil(JOINED_ROWS_PER_LANE / fan_out)
        self._lanes = _compute_salt_counts(df, keys, rows_per_bucket)
        self._keys = list(keys)
        if self._lanes is not None:
            df = self._lanes.dealt(df, "_lane")
            self._keys.append("_lane")
        self._partitions = (
            _choose_partition_count(df, rows_per_bucket) if fan_out > 1 else None
        )
        self._table = self._pinned(df)

    def join(self, other: DataFrame) -> DataFrame:
        """Inner join with `other`, replicating its hot-key rows to each salt bucket of the key."""
        if self._lanes is not None:
            other = self._lanes.copied(other, "_lane")
        return self._table.join(self._pinned(other), self._keys).drop("_lane")

    def _pinned(self, side: DataFrame) -> DataFrame:
        """Pin the partition count of a fan-out join so Spark does not coalesce its small input.

        Both sides are repartitioned, since either may be the one that is not broadcast.
        """
        return (
            side.repartition(self._partitions, *self._keys)
            if self._partitions
            else side
        )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join with salting for skew on either or both sides; each side is read twice."""
    salts = _compute_salt_counts(right, keys, JOINED_ROWS_PER_LANE // MANY_TO_MANY)
    if salts is not None:
        left = salts.copied(left, "_other_lane")
        right = salts.dealt(right, "_other_lane")
        keys = [*keys, "_other_lane"]
    return SaltedTable(left, keys, MANY_TO_MANY).join(right).drop("_other_lane")


@dataclass(frozen=True)
class _SaltCounts:
    """The salt bucket count per hot key, materialized so that Spark knows the table's size."""

    keys: Sequence[str]
    hot_keys: DataFrame

    def dealt(self, df: DataFrame, lane: str) -> DataFrame:
        """Salt each row by a hash of its content, so that task retries are deterministic."""
        return self._with_lane(df, lane, pmod(F.hash(*df.columns), col("_n_lanes")))

    def copied(self, df: DataFrame, lane: str) -> DataFrame:
        return self._with_lane(df, lane, explode(sequence(lit(0), col("_n_lanes") - 1)))

    def _with_lane(self, df: DataFrame, salt_column: str, lane: Column) -> DataFrame:
        joined = df.join(self.hot_keys, xxhash64(*self.keys) == col("_hot_key"), "left")
        with_counts = joined.withColumn("_n_lanes", coalesce("_n_lanes", lit(1)))
        return with_counts.withColumn(salt_column, lane).drop("_hot_key", "_n_lanes")


def _choose_partition_count(df: DataFrame, rows_per_bucket: int) -> int:
    """Return the session's shuffle partition count, or fewer if the input is too small for it."""
    limit = get_shuffle_partitions(df.sparkSession)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        limit
        if limit <= cores
        else min(limit, max(cores, df.count() // rows_per_bucket))
    )


def _compute_salt_counts(
    df: DataFrame, keys: Sequence[str], rows_per_bucket: int
) -> _SaltCounts | None:
    """Return the number of salt buckets each hot key needs, or None if no key is hot."""
    counts = df.groupBy(xxhash64(*keys).alias("_hot_key")).count()
    needed = ceil(col("count") / rows_per_bucket)
    n_salts = least(needed, lit(get_shuffle_partitions(df.sparkSession))).cast("int")
    hot_keys = materialize(
        counts.filter(needed > 1).select("_hot_key", n_salts.alias("_n_lanes"))
    )
    if hot_keys.isEmpty():
        release(hot_keys)
        return None
    return _SaltCounts(tuple(keys), hot_keys)
