"""Window calculations that scale to groups of any size.

A standard window sorts each group in a single task. Here the rows are first range-partitioned
into contiguous slices of similar size. Windows run within each slice, and per-slice aggregates
propagate the results across slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from reelstitch.operators.joins import lookup_join
from reelstitch.workspace import materialize

SLICE = "_slice"


@dataclass(frozen=True)
class Scan:
    """A window calculation that applies to both individual rows and per-slice aggregates."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _sum_scan(value: Column, window_fn: Callable[[Column, WindowSpec], Column]) -> Scan:
    return Scan(
        value,
        window_fn,
        summarise=lambda amount, _: F.sum(amount),
        combine=lambda local, carry: zeroifnull(local) + zeroifnull(carry),
    )


def _neighbour_scan(value: Column, offset_fn: Callable, boundary_agg: Callable) -> Scan:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    return Scan(
        struct(value.alias("value")),
        over=lambda wrapped, window: offset_fn(wrapped).over(window),
        summarise=boundary_agg,
        combine=lambda local, carry: coalesce(local, carry)["value"],
    )


def sum_preceding(value: Column) -> Scan:
    """Build a scan that sums the group's preceding rows; summing 1 gives a 0-based row number."""

    def sum_prefix(amount: Column, window: WindowSpec) -> Column:
        return F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1))

    return _sum_scan(value, sum_prefix)


def sum_following(value: Column) -> Scan:
    """Build a scan that sums the group's following rows."""

    def sum_suffix(amount: Column, window: WindowSpec) -> Column:
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum(amount).over(full_frame) - zeroifnull(
            F.sum(amount).over(running_frame)
        )

    return _sum_scan(value, sum_suffix)


def lag_value(value: Column) -> Scan:
    """Build a scan that returns the value in the group's previous row, or null."""
    return _neighbour_scan(value, lag, max_by)


def lead_value(value: Column) -> Scan:
    """Build a scan that returns the value in the group's next row, or null."""
    return _neighbour_scan(value, lead, min_by)


def last_non_null(value: Column) -> Scan:
    """Build a scan that returns the last non-null value in the group's preceding rows, or null."""

    def last_preceding(column: Column, window: WindowSpec) -> Column:
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return last(column, ignorenulls=True).over(preceding_frame)

    def last_in_slice(column: Column, sort_key: Column) -> Column:
        return max_by(column, when(column.isNotNull(), sort_key))

    return Scan(value, last_preceding, last_in_slice, coalesce)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted ascending by `order`, which must be unique per group."""

    keys: Sequence[str]
    order: Sequence[str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Assign slice IDs, materializing them because the range boundaries are sampled."""
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return materialize(partitioned.withColumn(SLICE, spark_partition_id()))

    def annotate(self, sliced: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan to a sliced DataFrame, which may be filtered after slicing."""
        slice_keys = [*self.keys, SLICE]
        row_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        slice_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        sort_key = struct(*self.order)

        summaries = sliced.groupBy(*slice_keys).agg(
            *(
                scan.summarise(scan.value, sort_key).alias(name)
                for name, scan in scans.items()
            )
        )
        carries = summaries.select(
            *slice_keys,
            count("*").over(Window.partitionBy(*self.keys)).alias("_n_pieces"),
            *(
                scan.over(col(name), slice_window).alias(f"_{name}")
                for name, scan in scans.items()
            ),
        )
        # Each slice boundary splits at most one group, so at most two rows per slice are broadcast.
        split_groups = broadcast(carries.filter(col("_n_pieces") > 1))
        results = {
            name: scan.combine(scan.over(scan.value, row_window), col(f"_{name}"))
            for name, scan in scans.items()
        }
        annotated = lookup_join(sliced, split_groups, slice_keys).withColumns(results)
        return annotated.drop("_n_pieces", *(f"_{name}" for name in scans))

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Slice a DataFrame and annotate it in one step."""
        return self.annotate(self.slice(df), **scans).drop(SLICE)


def scan_in_order(df: DataFrame, order_by: Sequence[str], **scans: Scan) -> DataFrame:
    """Apply scans to an entire DataFrame as a single ordered group."""
    global_group = OrderedGroups(["_everything"], order_by)
    return global_group.scan(df.withColumn("_everything", lit(True)), **scans).drop(
        "_everything"
    )


def flag_median_values(
    counts: DataFrame, keys: Sequence[str], value_column: str, frequency_column: str
) -> DataFrame:
    """Set ``is_middle`` on the one or two values whose mean is their group's exact median.

    `counts` has one row per group and distinct value; rows with frequency 0 are never flagged.
    """
    weight = col(frequency_column)
    cumulative_counts = OrderedGroups(keys, [value_column]).scan(
        counts, n_below=sum_preceding(weight), n_above=sum_following(weight)
    )
    is_middle = (weight > 0) & (F.abs(col("n_below") - col("n_above")) <= weight)
    return cumulative_counts.withColumn("is_middle", is_middle).drop(
        "n_below", "n_above"
    )
