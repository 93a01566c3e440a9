"""Executor-side array helpers for size-bounded text batching, tokenization and hashing."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Combine the hashes at `offsets` into one hash for each full sliding window."""
    n_windows = max(len(hashes) - max(offsets), 0)
    combined = np.zeros(n_windows, np.uint64)
    for offset in offsets:
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + n_windows]
    return combined


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def iter_block_slices(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of `texts` of about `block_bytes` each, to bound array memory usage."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    return (
        slice(*bounds)
        for bounds in pairwise(
            [*find_run_starts(ends // block_bytes).tolist(), len(texts)]
        )
    )


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks with about `block_bytes` of ``text`` each."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_block_slices(batch["text"], block_bytes)
    )


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts; the words of text i span ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes]) -> "Words":
        """Tokenize texts on ASCII whitespace."""
        data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        return cls(data, starts, ends - starts, np.searchsorted(starts, text_starts))

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in eight-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        n_chunks = (self.lengths + 7) >> 3
        offsets = 8 * concat_ranges(0, n_chunks)
        remaining = np.repeat(self.lengths, n_chunks) - offsets
        chunks = (
            uint64_view[np.repeat(self.starts, n_chunks) + offsets]
            & _LOW_BYTE_MASKS[remaining.clip(max=8)]
        )
        prefix_sums = np.cumsum(
            mix64(chunks + remaining.view(np.uint64) * GOLDEN_RATIO_64)
        )
        return np.diff(prefix_sums[np.cumsum(n_chunks) - 1], prepend=np.uint64(0))

    def spellings(self, indices: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the selected words as an Arrow binary array."""
        lengths = self.lengths[indices]
        data = self.data[concat_ranges(self.starts[indices], lengths)]
        buffers = lengths_to_offsets(lengths).astype(np.int32), data
        return pa.Array.from_buffers(
            pa.binary(), len(lengths), [None, *map(pa.py_buffer, buffers)]
        )

    def spaced(self, values: np.ndarray, padding: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word values with `padding` zeros around each text, and the text offsets."""
        text_starts = self.bounds[:-1] + padding * np.arange(1, len(self.bounds))
        padded = np.zeros(len(values) + padding * len(self.bounds), values.dtype)
        padded[concat_ranges(text_starts, self.per_text)] = values
        return padded, text_starts
