"""Deduplicate long byte substrings using a bucketed suffix array.

A window is the first `width` bytes of a suffix. Windows are bucketed by minimizer (the minimum hash
of their shorter substrings), so identical windows are always grouped together. Adjacent windows
usually share a minimizer and are shuffled as one text segment. A segment with a unique minimizer
can only match itself, so segments are counted first and text is fetched only for buckets that may
contain duplicates. Those are ordered by deep-shallow sorting, which compares the actual bytes, so
hash collisions cannot cause false matches.

Skewed buckets are salted. Each salted bucket is deduplicated separately, and the remaining windows
are rebucketed using longer substrings until no bucket is skewed.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from reelstitch.llm.arrays import (
    iter_blocks,
    lengths_to_offsets,
    combine,
    mix64,
    concat_ranges,
    find_run_starts,
)
from reelstitch.llm.corpus import DOC_KEY, checkpoint, doc_key, text_bytes
from reelstitch.llm.deep_shallow import KEY_BYTES, rank_suffixes
from reelstitch.operators.joins import lookup_join

WINDOWS_PER_PASSAGE = 1 << 16
WINDOWS_PER_SEGMENT = 128
SEGMENTS_PER_SALT = 2048
SEGMENTS_PER_SORT = 2048

# Hashed substring lengths for the first passes, as fractions of the window width. Later passes
# hash whole windows.
MINIMIZER_SHARES = (0.24, 0.8)

_SPLIT_BLOCK_BYTES = 1 << 16

# A passage is a chunk of a document whose ``text`` begins at byte offset ``start``.
_PASSAGE_KEY = (*DOC_KEY, "start")
_PASSAGE_SCHEMA = "doc_rank long, doc_hash long, start long"


def _compute_minimizers(
    text: bytes, width: int, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum hash over its substrings of the given length.

    Also return the indices of windows whose minimizer occurs at their start and again later.
    Only segments containing such a window can have internal duplicates.
    """
    octets = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)).copy()
    hashes = combine(mix64(octets), [*range(0, length - 8, 8), length - 8])
    minima = hashes
    n_covered = 1
    n_substrings = width - length + 1
    while n_covered < n_substrings:
        step = min(n_covered, n_substrings - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered = n_covered + step
    is_recurring = (hashes[: len(minima) - 1] == minima[:-1]) & (
        minima[1:] == minima[:-1]
    )
    return minima, np.flatnonzero(is_recurring)


def _split_passages(
    batches: Iterator[pa.RecordBatch], width: int, length: int
) -> Iterator[pa.RecordBatch]:
    """Split passages into segments (``offset``, ``n_windows``) whose windows share a minimizer."""
    for block in iter_blocks(batches, _SPLIT_BLOCK_BYTES):
        texts = block["text"].to_pylist()
        offsets = lengths_to_offsets([len(text) for text in texts])
        minimizers, recurring = _compute_minimizers(b"".join(texts), width, length)
        window_ends = offsets[1:] - width + 1
        boundaries = np.sort(
            np.concatenate([find_run_starts(minimizers), offsets[:-1], window_ends])
        )
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        sizes = np.where(boundaries[:-1] < window_ends[rows], np.diff(boundaries), 0)

        n_segments = -(-sizes // WINDOWS_PER_SEGMENT)
        runs = np.repeat(np.arange(len(sizes)), n_segments)
        starts, rows = (
            boundaries[runs] + WINDOWS_PER_SEGMENT * concat_ranges(0, n_segments),
            rows[runs],
        )
        ends = np.minimum(boundaries[runs + 1], starts + WINDOWS_PER_SEGMENT)
        segments = {
            "offset": (starts - offsets[rows]).astype(np.int32),
            "n_windows": (ends - starts).astype(np.int32),
            "minimizer": minimizers[starts].view(np.int64),
            "may_repeat": np.searchsorted(recurring, starts)
            < np.searchsorted(recurring, ends),
        }
        yield pa.record_batch(
            {name: block[name].take(rows) for name in _PASSAGE_KEY} | segments
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup segments sorted by bucket into small batches without splitting any bucket."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        starts = find_run_starts(batch["bucket"].to_numpy())
        boundaries = starts[find_run_starts(starts // SEGMENTS_PER_SORT)].tolist()
        yield from (batch[start:end] for start, end in pairwise(boundaries))
        pending = [batch[start:] for start in boundaries[-1:]]
    yield from pending


def _has_earlier_occurrence(
    segments: pa.RecordBatch, ranks: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows that have the same suffix rank as an earlier window."""
    sort_order = np.lexsort(
        [segments[name].to_numpy() for name in reversed(_PASSAGE_KEY)]
    )
    positions = concat_ranges(np.argsort(sort_order) * WINDOWS_PER_SEGMENT, sizes)
    earliest = np.full(len(ranks), np.iinfo(np.int64).max)
    np.minimum.at(earliest, ranks, positions)
    return positions > earliest[ranks]


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of duplicate windows (null text) and runs that need another pass (with text)."""
    for segments in _rebatch_by_bucket(batches):
        text = b"".join(segments["text"].to_pylist())
        sizes = segments["n_windows"].to_numpy().astype(np.int64)
        window_offsets = lengths_to_offsets(sizes)
        byte_offsets = lengths_to_offsets(sizes + width - 1)
        suffixes = concat_ranges(byte_offsets[:-1], sizes)
        bucket_sizes = np.add.reduceat(
            sizes, find_run_starts(segments["bucket"].to_numpy())
        )
        ranks = rank_suffixes(
            np.frombuffer(text, np.uint8), suffixes, bucket_sizes, width
        )
        is_duplicate = _has_earlier_occurrence(segments, ranks, sizes)

        segment_ids = np.repeat(np.arange(len(sizes)), sizes)
        run_starts = find_run_starts(2 * segment_ids + is_duplicate)
        lengths = np.diff(run_starts, append=len(segment_ids)) + width - 1
        is_skewed = segments["is_crowded"].to_numpy(zero_copy_only=False)
        should_emit = is_duplicate[run_starts] | is_skewed[segment_ids[run_starts]]
        run_starts = run_starts[should_emit]
        lengths = lengths[should_emit]
        rows = segment_ids[run_starts]
        starts = segments["start"].to_numpy()[rows] + run_starts - window_offsets[rows]
        runs = zip(
            is_duplicate[run_starts].tolist(),
            suffixes[run_starts].tolist(),
            lengths.tolist(),
        )
        texts = [
            None if duplicated else text[offset : offset + n]
            for duplicated, offset, n in runs
        ]
        columns = {
            "start": starts,
            "end": starts + lengths,
            "text": pa.array(texts, pa.binary()),
        }
        yield pa.record_batch(
            {name: segments[name].take(rows) for name in DOC_KEY} | columns
        )


def _find_candidate_segments(
    passages: DataFrame, width: int, length: int, segments_per_salt: int
) -> DataFrame:
    """Collect each passage's possible duplicate segments, with their buckets, in ``stretches``."""
    schema = f"{_PASSAGE_SCHEMA}, offset int, n_windows int, minimizer long, may_repeat boolean"
    segments = checkpoint(
        passages.mapInArrow(
            partial(_split_passages, width=width, length=length), schema
        )
    )
    counts = segments.groupBy("minimizer").agg(
        count("*").alias("n"), bool_or("may_repeat").alias("may_repeat")
    )
    counts = counts.filter((col("n") > 1) | col("may_repeat")).drop("may_repeat")
    candidates = lookup_join(segments, counts, ["minimizer"], "inner")
    salt = pmod(
        xxhash64(*_PASSAGE_KEY, "offset", "n"), ceil(col("n") / segments_per_salt)
    )
    segment = struct(
        "offset",
        "n_windows",
        xxhash64("minimizer", salt).alias("bucket"),
        (col("n") > segments_per_salt).alias("is_crowded"),
    )
    by_passage = candidates.groupBy(*_PASSAGE_KEY).agg(
        collect_set(segment).alias("stretches")
    )
    return checkpoint(by_passage, segments)


def _run_sort_pass(
    passages: DataFrame, width: int, length: int, segments_per_salt: int
) -> DataFrame:
    candidates = _find_candidate_segments(passages, width, length, segments_per_salt)
    with_text = passages.dropDuplicates(list(_PASSAGE_KEY)).join(
        candidates, list(_PASSAGE_KEY)
    )
    segments = with_text.select(*_PASSAGE_KEY, "text", inline("stretches")).select(
        *DOC_KEY,
        (col("start") + col("offset")).alias("start"),
        substring("text", col("offset") + 1, col("n_windows") + width - 1).alias(
            "text"
        ),
        "n_windows",
        "bucket",
        "is_crowded",
    )
    buckets = segments.repartition("bucket").sortWithinPartitions("bucket")
    schema = f"{_PASSAGE_SCHEMA}, end long, text binary"
    return checkpoint(
        buckets.mapInArrow(partial(_sort_buckets, width=width), schema), candidates
    )


def _find_repeated_ranges(
    texts: DataFrame, width: int, segments_per_salt: int
) -> DataFrame:
    """Return the duplicate byte ``ranges``, possibly overlapping, of each document that has any."""
    last_window = F.length("text").cast("long") - width
    starts = sequence(lit(0), last_window, lit(WINDOWS_PER_PASSAGE))
    passage_text = substring(
        "text", col("start").cast("int") + 1, WINDOWS_PER_PASSAGE + width - 1
    )
    passages = texts.filter(last_window >= 0).withColumn("start", explode(starts))
    passages = passages.select(*_PASSAGE_KEY, passage_text.alias("text"))

    pass_results = []
    for fraction in chain(MINIMIZER_SHARES, repeat(1)):
        length = max(round(fraction * width), KEY_BYTES)
        pass_results.append(_run_sort_pass(passages, width, length, segments_per_salt))
        passages = pass_results[-1].filter(col("text").isNotNull()).drop("end")
        if passages.isEmpty():
            break
    duplicates = reduce(DataFrame.union, pass_results).filter(col("text").isNull())
    sorted_ranges = sort_array(collect_list(struct("start", "end"))).alias("ranges")
    return checkpoint(duplicates.groupBy(*DOC_KEY).agg(sorted_ranges), *pass_results)


def _remove_ranges(
    text: bytes, removed: pa.ListScalar
) -> tuple[list[tuple[int, int]], bytes]:
    """Merge sorted ranges into maximal spans and remove those spans from the text."""
    if not removed.is_valid:
        return [], text
    starts, ends = (bounds.to_numpy() for bounds in removed.values.flatten())
    max_ends = np.maximum.accumulate(ends)
    has_gap = starts[1:] > max_ends[:-1]
    starts = starts[np.append(True, has_gap)].tolist()
    ends = max_ends[np.append(has_gap, True)].tolist()
    gaps = zip([0, *ends], [*starts, len(text)])
    return list(zip(starts, ends)), b"".join(text[start:end] for start, end in gaps)


def remove_repeated_bytes(
    docs: DataFrame, width: int = 100, lane_size: int = SEGMENTS_PER_SALT
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte is removed if it is part of a `width`-byte substring that also starts earlier in the
    same document or in an earlier one. Spans are maximal and use zero-based, end-exclusive UTF-8
    byte offsets, so they may split a character. `lane_size` is the target number of segments per
    salt; it bounds task memory and does not affect the result.

    Null text is treated as empty, and long texts are split across tasks. Duplicate rows count as
    one document and get identical results; null ids sort last. Other columns are ignored, and
    empty input produces empty output.
    """
    if width < KEY_BYTES or lane_size < 4:
        raise ValueError(
            f"width must be at least {KEY_BYTES}, and lane_size at least 4"
        )
    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    result_type = pa.struct([("spans", pa.list_(span_type)), ("kept", pa.binary())])

    def remove_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            results = pa.array(
                map(_remove_ranges, block["text"].to_pylist(), block["ranges"]),
                result_type,
            )
            columns = [block["doc_id"], block["n_bytes"], *results.flatten()]
            yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])

    texts = docs.select(
        *doc_key(), col("doc_id").cast("long"), text_bytes().alias("text")
    )
    with_ranges = texts.join(
        _find_repeated_ranges(texts, width, lane_size), list(DOC_KEY), "left"
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return with_ranges.withColumn("n_bytes", F.length("text").cast("long")).mapInArrow(
        remove_duplicates, schema
    )
