"""Resample sources to target weights by entropy balancing, using only DataFrame functions.

Each potential copy of a document is either sampled or not. Among all sampling distributions that
meet every source's target word count, entropy balancing (Hainmueller, 2012) selects the one closest
to the original corpus. It tilts the odds of a copy by ``exp(multiplier * size)``, with one Lagrange
multiplier per source. The multipliers minimise a convex dual, and Newton's method solves for all of
them at once, with one aggregation per iteration. The resulting sampling rates are then rounded to
integer copy counts.

Per-source state stays in DataFrames throughout, so sources are not limited in number or size.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    signum,
    try_divide,
    when,
)

from reelstitch.llm.corpus import (
    DOC_KEY,
    WORD_PATTERN,
    checkpoint,
    doc_key,
    pack_rows,
    text_or_empty,
    dedup_packed_rows,
)
from reelstitch.operators.joins import lookup_join
from reelstitch.operators.ordering import OrderedGroups, scan_in_order, sum_preceding
from reelstitch.workspace import release

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightsFn = Callable[[DataFrame], DataFrame]

# Newton's method stops within this relative tolerance of a target, or within half a word.
TOLERANCE = 1e-6
MAX_ITERATIONS = 100


def cyclic_weights(pattern: Sequence[float]) -> WeightsFn:
    """Assign weights round-robin from `pattern` to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("is_null", col("source").isNull())
        numbered = scan_in_order(
            flagged, ["is_null", "source"], number=sum_preceding(lit(1))
        )
        pattern_index = (col("number") % len(pattern)).cast("int")
        weight = get(lit([float(weight) for weight in pattern]), pattern_index)
        return numbered.select(*sources.columns, weight.alias("weight"))

    return add_weights


def weights_from_table(table: DataFrame) -> WeightsFn:
    """Look up each ``weight`` in a table with one row per ``source``; unmatched sources get 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_lookup = table.select("source", col("weight").cast("double"))
        return lookup_join(sources, weight_lookup, ["source"]).fillna({"weight": 0.0})

    return add_weights


def _allocate_source_targets(
    sources: DataFrame, budget_ratio: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by weight, iteratively redistributing capped sources' excess."""
    weight = col("weight")
    capacity = (max_copies * col("source_size")).cast("double")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = words_per_weight * weight >= capacity
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            budget_ratio * F.sum("source_size")
            - F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(words_per_weight * weight, capacity)
            )
        words_per_weight = max(words_per_weight, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped


def _sampling_rate(max_copies: int) -> Column:
    """Return a document's expected copy count from its ``size`` and its source's ``multiplier``."""
    base_log_odds = -math.log(max(max_copies - 1, 1))
    log_odds = base_log_odds + col("multiplier") * col("size")
    return (
        when((col("size") == 0) | (col("target") <= 0), 0.0)
        .when(col("target") >= max_copies * col("source_size"), float(max_copies))
        .otherwise(max_copies / (1 + exp(-log_odds)))
    )


def _solve_dual(doc_sizes: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Solve for each source's ``multiplier``, bisecting when a Newton step leaves the bracket."""
    size_counts = checkpoint(doc_sizes.groupBy("source", "size").count())
    rate = _sampling_rate(max_copies)
    n_words = col("count") * col("size")
    multiplier = col("multiplier")
    gradient = col("expected") - col("target")
    low = when(gradient < 0, multiplier).otherwise(col("low"))
    high = when(gradient > 0, multiplier).otherwise(col("high"))
    newton_estimate = multiplier - try_divide(gradient, col("curvature"))
    has_converged = F.abs(gradient) <= greatest(TOLERANCE * col("target"), lit(0.5))
    updates = {
        "multiplier": when(has_converged, multiplier)
        .when((low < newton_estimate) & (newton_estimate < high), newton_estimate)
        .otherwise((low + high) / 2),
        "low": low,
        "high": high,
        "is_solved": has_converged,
    }

    # At these bounds the sampling rate saturates, even for a one-word document.
    initial_values = {"multiplier": lit(0.0), "low": lit(-50.0), "high": lit(50.0)}
    state = targets.withColumns(initial_values)
    state_columns = state.columns
    for _ in range(MAX_ITERATIONS):
        derivatives = (
            lookup_join(size_counts, state.select(state_columns), ["source"], "inner")
            .groupBy(state_columns)
            .agg(
                F.sum(n_words * rate).alias("expected"),
                F.sum(n_words * rate * (1 - rate / max_copies) * col("size")).alias(
                    "curvature"
                ),
            )
        )
        state = checkpoint(derivatives.withColumns(updates), state)
        if state.filter(~col("is_solved")).isEmpty():
            release(size_counts)
            # Round to single precision, since the low-order bits depend on summation order.
            rounded_multiplier = (
                multiplier.cast("float").cast("double").alias("multiplier")
            )
            return state.select("source", "source_size", "target", rounded_multiplier)
    raise RuntimeError(f"the mixture was not balanced in {MAX_ITERATIONS} iterations")


def _adjust_rounding(plan: DataFrame, order_by: str, reach: Column) -> DataFrame:
    """Flip the rounding of documents, in `order_by` order, to move each source towards its target.

    A document is eligible if ``reach * size`` is less than the gap to the target. It is flipped if
    that still holds after subtracting the sizes of the preceding eligible documents from the gap.
    """
    sampled_words = F.sum(col("copies") * col("size"))
    gaps = plan.groupBy("source").agg(
        (F.max("target") - sampled_words).alias("missing")
    )
    required_gap = reach * col("size")
    gap = F.abs("missing")
    flipped_copies = col("copies") + signum("missing").cast("long")
    is_eligible = flipped_copies.between(floor("rate"), col("most_copies")) & (
        required_gap < gap
    )
    candidates = lookup_join(plan, gaps, ["source"], "inner")
    candidates = candidates.withColumn(
        "offer", when(is_eligible, col("size")).otherwise(0)
    )

    by_source = OrderedGroups(["source"], [order_by, *DOC_KEY, "repeat_no"])
    sliced = by_source.slice(candidates)
    running_totals = by_source.annotate(sliced, ahead=sum_preceding(col("offer")))
    should_flip = (col("offer") > 0) & (col("ahead") + required_gap < gap)
    adjusted = running_totals.withColumn(
        "copies", when(should_flip, flipped_copies).otherwise(col("copies"))
    )
    return checkpoint(adjusted.select(plan.columns), plan, sliced)


def _round_rates(doc_rates: DataFrame, max_copies: int, seed: int) -> DataFrame:
    """Round rates by Pareto order sampling (Rosén, 1997), stopping at each source's target.

    A second pass closes the remaining gap with the smallest documents. In a downsampled source
    those have mostly been rounded up, so its sampling stops just above the target. For all other
    sources it stops just below.
    """
    uniform = (F.hash(lit(seed), *DOC_KEY) + 2**31 + 0.5) / 2**32
    copies = floor("rate")
    fraction = col("rate") - copies
    initial_values = {
        "copies": copies,
        "most_copies": least(copies + 1, lit(max_copies)),
        "turn": -(fraction / (1 - fraction)) / (uniform / (1 - uniform)),
    }
    reach = when(col("multiplier") < 0, 0.0).otherwise(1.0)
    sampled = _adjust_rounding(
        checkpoint(doc_rates.withColumns(initial_values)), "turn", reach
    )
    return _adjust_rounding(sampled, "size", reach=lit(0.5))


def plan_mixture(
    docs: DataFrame,
    weights_fn: WeightsFn,
    budget_ratio: float,
    max_copies: int,
    seed: int = 0,
) -> DataFrame:
    """Compute ``size``, ``rate``, ``copies``, ``source_size`` and ``target`` for each row.

    The size is the word count of the full text, split on ASCII whitespace. A budget of
    `budget_ratio` times the corpus size is allocated to sources by weight, with each source capped
    at `max_copies` times its own size. Each source deviates from its target by at most half its
    longest document, and the result is deterministic.

    Null and empty texts have size 0 and get no copies. Null is treated as a separate source.
    Duplicate rows and rows with a null ID are planned individually, like any other row. Other
    columns are ignored, and empty input gives empty output.
    """
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
    row_id = monotonically_increasing_id().alias("repeat_no")
    source = col("source").cast("string")
    doc_sizes = checkpoint(docs.select(*doc_key(), "doc_id", row_id, source, size))
    sources = checkpoint(
        weights_fn(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    multipliers = _solve_dual(
        doc_sizes,
        _allocate_source_targets(sources, budget_ratio, max_copies),
        max_copies,
    )
    doc_rates = lookup_join(doc_sizes, multipliers, ["source"], "inner").withColumn(
        "rate", _sampling_rate(max_copies)
    )
    rounded = _round_rates(doc_rates, max_copies, seed)
    release(doc_sizes, sources)
    return rounded.select(
        *DOC_KEY, "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document as planned, keeping all columns and adding a 1-based ``copy_no``.

    Copies of duplicate rows within a source are summed and numbered consecutively.
    """
    join_keys = [*DOC_KEY, "source_key"]
    copy_counts = plan.filter(col("copies") > 0).withColumn(
        "source_key", array("source")
    )
    copy_counts = copy_counts.groupBy(join_keys).agg(F.sum("copies").alias("copies"))
    packed = pack_rows(docs).withColumn(
        "source_key", array(col("row.source").cast("string"))
    )
    sampled = dedup_packed_rows(packed, "source_key").join(copy_counts, join_keys)
    exploded = sampled.withColumn("copy_no", explode(sequence(lit(1), "copies")))
    numbered_row = col("row").withField("copy_no", col("copy_no"))
    return exploded.select(numbered_row.alias("row")).select("row.*")
