"""Detect benchmark contamination in training documents using spaced seeds.

A mask selects some of the words in a short window and ignores the others, so its hash is unaffected
by a substitution at an ignored position. Benchmark hashes are joined with corpus hashes, and each
hit is verified by comparing the surrounding words. The masks are chosen so that at least one
detects every overlap within the tolerance (Kucherov, Noé and Roytberg, 2005).

Before the join, a fixed-size Bloom filter discards corpus hashes absent from the benchmark.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    flatten,
    inline,
    least,
    lit,
    pmod,
    struct,
)

from reelstitch.llm.arrays import Words, iter_blocks, combine, mix64, concat_ranges
from reelstitch.llm.corpus import (
    DOC_KEY,
    checkpoint,
    doc_key,
    pack_rows,
    normalize_words,
    text_or_empty,
)

# Number of 64-bit cells in the Bloom filter (8 MB). Each seed sets six bits in one cell.
BLOOM_FILTER_SIZE = 1 << 20
_BLOOM_FILTER_SHIFTS = range(28, 64, 6)

_SEEDS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed masks for overlaps of `window` aligned words with at most `substitutions` mismatches.

    An item with fewer words must match exactly and in full. Items shorter than every mask are too
    generic to indicate contamination and are ignored. In a mask, ``-`` is an ignored position.
    """

    masks: Sequence[str] = ("###-####", "###-#--###", "##-#--#-#--##")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        placements = [
            {shift + offset for offset in self.offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(f"no mask survives substitutions at {mismatches}")

    @staticmethod
    def offsets(mask: str) -> list[int]:
        return [offset for offset, symbol in enumerate(mask) if symbol == "#"]

    @property
    def lead(self) -> int:
        """The maximum offset, in words, of a seed within a window."""
        return self.window - min(map(len, self.masks))


def _extract_seeds(
    texts: DataFrame,
    seeds: SpacedSeeds,
    seed_filter: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return each ``seed`` that passes `seed_filter`, with its ``position`` and context.

    `texts` holds a ``text`` column and its key columns. ``around`` holds the surrounding word
    hashes, zero-padded beyond the text boundaries.
    """
    key_schema = texts.drop("text").schema
    context_width = seeds.lead + seeds.window

    def hash_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            words = Words.split(block["text"].to_pylist())
            hashes, text_starts = words.spaced(words.hashes(), context_width)
            for mask in seeds.masks:
                positions = concat_ranges(
                    text_starts, (words.per_text - len(mask) + 1).clip(min=0)
                )
                seed_hashes = mix64(combine(hashes, seeds.offsets(mask))[positions])
                accepted_indices = np.flatnonzero(seed_filter(seed_hashes))
                for batch_start in range(0, len(accepted_indices), _SEEDS_PER_BATCH):
                    indices = accepted_indices[
                        batch_start : batch_start + _SEEDS_PER_BATCH
                    ]
                    row_indices = (
                        np.searchsorted(text_starts, positions[indices], "right") - 1
                    )
                    context = sliding_window_view(hashes, context_width)[
                        positions[indices] - seeds.lead
                    ]
                    seed_columns = {
                        "seed": seed_hashes[indices].view(np.int64),
                        "position": positions[indices] - text_starts[row_indices],
                        "n_words": words.per_text[row_indices],
                        "around": pa.array(
                            context.view(f"V{8 * context_width}").ravel().tolist()
                        ),
                    }
                    yield pa.record_batch(
                        {
                            name: block[name].take(row_indices)
                            for name in key_schema.names
                        }
                        | seed_columns
                    )

    normalized = texts.withColumn(
        "text", normalize_words(text_or_empty()).cast("binary")
    )
    schema = (
        f"{key_schema.toDDL()}, seed long, position long, n_words long, around binary"
    )
    return normalized.mapInArrow(hash_seeds, schema)


def _build_bloom_filter(item_seeds: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a membership test for item seeds, with no false negatives and few false positives."""
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    by_cell = item_seeds.groupBy(pmod("seed", BLOOM_FILTER_SIZE).alias("cell"))
    populated = by_cell.agg(bit_or(expr(bitmask_sql)).alias("bits")).toArrow()
    cells = np.zeros(BLOOM_FILTER_SIZE, np.uint64)
    cells[populated["cell"].to_numpy()] = populated["bits"].to_numpy().view(np.uint64)
    broadcast_cells = item_seeds.sparkSession.sparkContext.broadcast(cells)

    def might_contain(seed_hashes: np.ndarray) -> np.ndarray:
        cell_bits = broadcast_cells.value[
            (seed_hashes % BLOOM_FILTER_SIZE).view(np.int64)
        ]
        all_bits_set = np.uint64(1)
        for shift in _BLOOM_FILTER_SHIFTS:
            all_bits_set = all_bits_set & (cell_bits >> (seed_hashes >> shift & 63))
        return all_bits_set == 1

    return might_contain


def _match_span(
    seeds: SpacedSeeds, doc_context: Column, item_context: Column, item_size: Column
) -> Column:
    """Return the overlap's ``start`` and ``end`` relative to the seed, or null if there is none."""

    def to_hash_matrix(column: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(
            len(column), -1
        )

    @arrow_udf("start long, end long")
    def verify(
        doc_contexts: pa.Array, item_contexts: pa.Array, item_sizes: pa.Array
    ) -> pa.Array:
        doc_hashes = to_hash_matrix(doc_contexts)
        item_hashes = to_hash_matrix(item_contexts)
        required_words = item_sizes.to_numpy().clip(max=seeds.window)
        max_mismatches = np.where(
            required_words == seeds.window, seeds.substitutions, 0
        )
        is_aligned = (doc_hashes != 0) & (item_hashes != 0)
        is_equal = is_aligned & (doc_hashes == item_hashes)
        is_matched = np.zeros_like(is_equal)
        for start in range(seeds.lead + 1):
            window = np.s_[:, start : start + seeds.window]
            is_full = is_aligned[window].sum(axis=1) == required_words
            overlaps = is_full & (
                is_equal[window].sum(axis=1) >= required_words - max_mismatches
            )
            is_matched[window] |= is_aligned[window] & overlaps[:, None]
        starts = is_matched.argmax(axis=1) - seeds.lead
        ends = seeds.window - is_matched[:, ::-1].argmax(axis=1)
        unmatched = pa.array(~is_matched.any(axis=1))
        return pa.StructArray.from_arrays(
            [starts, ends], ["start", "end"], mask=unmatched
        )

    return verify(doc_context, item_context, item_size)


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return the ``item_ids`` and merged word ``spans`` of each contaminated document."""
    benchmark_seeds = _extract_seeds(
        benchmark.select("item_id", "text"), seeds, np.ones_like
    )
    # Group items that share a passage, such as an instruction, to verify them together.
    item_seeds = checkpoint(
        benchmark_seeds.groupBy(
            "seed",
            col("around").alias("item_around"),
            least("n_words", lit(seeds.window)).alias("size"),
        ).agg(collect_set("item_id").alias("item_ids"))
    )
    doc_seeds = _extract_seeds(
        docs.select(*doc_key(), "text"), seeds, _build_bloom_filter(item_seeds)
    )
    match = _match_span(seeds, col("around"), col("item_around"), col("size"))
    hits = doc_seeds.hint("merge").join(item_seeds, "seed")
    hits = hits.select(*DOC_KEY, "item_ids", "position", inline(array(match))).dropna()
    absolute_spans = hits.withColumns(
        {bound: col("position") + col(bound) for bound in ("start", "end")}
    )

    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    all_item_ids = array_sort(array_distinct(flatten(collect_set("item_ids"))))
    merged_spans = (
        absolute_spans.drop("position")
        .distinct()
        .withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("span", count_if("opens").over(doc_window))
        .groupBy(*DOC_KEY, "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            all_item_ids.alias("item_ids"),
        )
    )
    per_document = merged_spans.groupBy(*DOC_KEY).agg(
        all_item_ids.alias("item_ids"),
        array_sort(collect_list(struct("start", "end"))).alias("spans"),
    )
    return checkpoint(per_document, item_seeds)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, matched ``item_ids`` and ``spans`` for every row.

    Words are lowercased runs of letters and digits. Spans are zero-based, end-exclusive word
    offsets. Null and empty texts never match on either side, and long texts are not truncated.
    An item with a null id flags contamination but is omitted from ``item_ids``. Duplicate items
    count once, duplicate rows get identical results and a null ``doc_id`` is treated like any
    other. Other columns are ignored. An empty benchmark leaves all documents clean, and an empty
    corpus returns no rows.
    """
    keyed_docs = docs.select(*doc_key(), "doc_id")
    with_overlaps = keyed_docs.join(
        _find_overlaps(docs, benchmark, seeds), list(DOC_KEY), "left"
    )
    return with_overlaps.select(
        "doc_id",
        col("spans").isNotNull().alias("contaminated"),
        *(coalesce(name, array()).alias(name) for name in ("item_ids", "spans")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, preserving all input columns."""
    overlaps = _find_overlaps(docs, benchmark, seeds)
    return pack_rows(docs).join(overlaps, list(DOC_KEY), "left_anti").select("row.*")
