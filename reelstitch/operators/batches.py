"""Split a table into batches and find the stored rows that a batch can affect."""

import operator
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, percentile_approx, when

DEFAULT_BATCHES = 3
MAX_RANGES = 16


def compute_batch_boundaries(df: DataFrame, arrival_col: str, n_batches: int) -> list:
    """Return the sorted, inclusive upper bounds of up to `n_batches` similarly sized batches.

    Rows with the same `arrival_col` value stay in the same batch. The column must not contain nulls.
    """
    fractions = [i / n_batches for i in range(1, n_batches + 1)]
    quantile_expr = percentile_approx(arrival_col, fractions, max(100, 10 * n_batches))
    quantiles, latest = df.agg(quantile_expr, F.max(arrival_col)).first()
    return (
        []
        if latest is None
        else [*sorted({q for q in quantiles[:-1] if q < latest}), latest]
    )


def batch_number(arrival: Column, boundaries: Sequence, offset: int = 0) -> Column:
    """Return each row's batch number using a binary search over `boundaries`."""
    middle = len(boundaries) // 2
    if not middle:
        return lit(offset)
    lower_half = when(
        arrival <= boundaries[middle - 1],
        batch_number(arrival, boundaries[:middle], offset),
    )
    return lower_half.otherwise(
        batch_number(arrival, boundaries[middle:], offset + middle)
    )


def iter_arrival_batches(
    df: DataFrame, arrival_col: str, n_batches: int
) -> Iterator[tuple[object, DataFrame]]:
    """Yield (upper bound, batch) pairs in arrival order; empty input yields one empty batch."""
    remaining = df
    boundaries = compute_batch_boundaries(df, arrival_col, n_batches)
    if not boundaries:
        yield None, df
    for end in boundaries:
        yield end, remaining.filter(col(arrival_col) <= end)
        remaining = df.filter(col(arrival_col) > end)


def build_batch_overlap_filter(
    batch: DataFrame,
    time_col: str,
    period: int,
    start_col: str,
    end_col: str,
    margin: int,
) -> Column:
    """Build a predicate matching all stored rows whose time range is within `margin` of a batch row.

    The predicate lists only the periods present in the batch, as literals, so Parquet statistics
    can skip the remaining history regardless of how old the batch's oldest row is. Ranges
    separated by the smallest gaps are merged to keep the predicate short.
    """
    bounds = batch.groupBy(floor(col(time_col) / period)).agg(
        F.min(time_col), F.max(time_col)
    )
    ranges = sorted(row[1:] for row in bounds.collect())
    if not ranges:
        return lit(False)
    gaps = [(earlier[1], later[0]) for earlier, later in pairwise(ranges)]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    endpoints = [ranges[0][0], *chain.from_iterable(largest_gaps), ranges[-1][1]]
    predicates = (
        (col(end_col) >= low - margin) & (col(start_col) <= high + margin)
        for low, high in zip(endpoints[::2], endpoints[1::2])
    )
    return reduce(operator.or_, predicates)
