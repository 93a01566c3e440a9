"""Hashed maximum-entropy language model: feature hashing, hierarchical softmax and SGD updates.

Every token is assigned to one of a few hundred slots. The most frequent tokens get a dedicated
slot, and the rest are hashed into shared slots by their last two bytes. Slots are grouped into
classes, and

    P(token | history) = P(class | history) * P(slot | class, history) * P(token | slot, history)

(Goodman, 2001). The last factor is a hierarchical softmax, deep enough to give each token in the
slot its own leaf (Morin and Bengio, 2005). The logits of each softmax are sums of weights, looked
up in a single table by hashed n-gram and skip-gram features of the history (Mikolov et al., 2011).
With all weights at zero this reduces to the unigram model.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd

from reelstitch.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    lengths_to_offsets,
    mix64,
    concat_ranges,
)

N_CLASSES = SLOTS_PER_CLASS = 16
N_SLOTS = N_CLASSES * SLOTS_PER_CLASS
PRIVATE_SLOTS = N_SLOTS // 2
_BITS_PER_LEVEL = SLOTS_PER_CLASS.bit_length() - 1

# Each feature template lists distances back from the predicted token. The n-grams and skip-grams
# cover both tokens and their slots, since slots remain informative when a token is rare.
TOKEN_FEATURES = ((1,), (1, 2), (2,))
SLOT_FEATURES = ((1,), (2,))

TOKENS_PER_STEP = 2048

# The learning rate of a weight row is 1 / (DAMPING + previous uses / DECAY + uses in this batch).
DAMPING = 12.0
DECAY = 24.0


def assign_slots(words: Words, frequency_ranks: np.ndarray) -> np.ndarray:
    """Assign each token a dedicated slot by frequency rank, or a shared slot by suffix hash."""
    ends = words.starts + words.lengths
    penultimate_bytes = np.where(words.lengths > 1, words.data[ends - 2], 0).astype(
        np.uint64
    )
    suffix_hashes = (
        (penultimate_bytes << 8 | words.data[ends - 1]) * GOLDEN_RATIO_64 >> 32
    ).view(np.int64)
    shared_slots = PRIVATE_SLOTS + (suffix_hashes * (N_SLOTS - PRIVATE_SLOTS) >> 32)
    return np.where(frequency_ranks < PRIVATE_SLOTS, frequency_ranks, shared_slots)


def hash_features(
    words: Words, token_hashes: np.ndarray, slots: np.ndarray
) -> np.ndarray:
    """Return a 32-bit hash per feature and token. Histories never cross text boundaries."""
    features = []
    slot_codes = (slots + 1).view(np.uint64)
    for values, templates in (
        (token_hashes, TOKEN_FEATURES),
        (slot_codes, SLOT_FEATURES),
    ):
        padded, text_starts = words.spaced(values, max(map(max, templates)))
        positions = concat_ranges(text_starts, words.per_text)
        for distances in templates:
            feature = np.full(len(positions), len(features) + 1, np.uint64)
            for distance in distances:
                feature = feature * GOLDEN_RATIO_64 + padded[positions - distance]
            features.append(mix64(feature) >> 32)
    return np.array(features).view(np.int64)


@dataclass(frozen=True)
class TokenTree:
    """Hierarchical softmax tree over the tokens of each slot.

    Leaf 0 of a slot is the unknown token, followed by the known tokens in ascending count order.
    Leaves with equal counts are contiguous, so the count histogram gives the mass of any node:
    `corners` holds the histogram bin boundaries and `masses` the cumulative smoothed count at each.
    Only nodes that contain a boundary can be non-uniform. These are indexed by `uneven` and each
    has a row in `priors`; all other nodes share the uniform last row.
    """

    slot_bounds: np.ndarray
    corners: np.ndarray
    masses: np.ndarray
    uneven: pd.Index | None = None
    priors: np.ndarray | None = None

    @classmethod
    def of(cls, histogram: list[tuple[int, int, int]], smoothing: float) -> "TokenTree":
        """Build the tree from (slot, count, number of tokens with that slot and count) rows."""
        unknown_bins = [(slot, 0, 1) for slot in range(N_SLOTS)]
        slots, counts, n_tokens = np.array(sorted([*unknown_bins, *histogram])).T
        bin_edges = lengths_to_offsets(n_tokens)
        cum_masses = lengths_to_offsets(counts * n_tokens) + smoothing * bin_edges
        tree = cls(
            bin_edges[slots.searchsorted(range(N_SLOTS + 1))],
            bin_edges.astype(float),
            cum_masses,
        )
        return tree._with_priors(slots, bin_edges[1:] - 1 - tree.slot_bounds[slots])

    @property
    def slot_masses(self) -> np.ndarray:
        return self._between(self.slot_bounds)

    def choices(self, slots: np.ndarray, leaves: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the token index, node hash, priors and label for each node on the leaf paths."""
        token_idx, nodes, labels = self._paths(slots, leaves)
        node_hashes = (mix64(nodes.view(np.uint64)) >> 32).view(np.int64)
        return (
            token_idx,
            node_hashes,
            self.priors.take(self.uneven.get_indexer(nodes), axis=0),
            labels,
        )

    def _paths(self, slots: np.ndarray, leaves: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the token index, node ID and label for each node on the leaf paths.

        A node ID encodes the node's first leaf and its level.
        """
        n_bits = np.frexp(np.diff(self.slot_bounds) - 1)[1]
        n_bits[:PRIVATE_SLOTS] = 0
        depths = (-(-n_bits // _BITS_PER_LEVEL))[slots]
        token_idx = np.repeat(np.arange(len(slots)), depths)
        shifts = _BITS_PER_LEVEL * (
            np.arange(len(token_idx)) - lengths_to_offsets(depths).take(token_idx)
        )
        children = leaves.take(token_idx) >> shifts
        labels = children & (SLOTS_PER_CLASS - 1)
        first_leaves = self.slot_bounds.take(slots).take(token_idx) + (
            (children - labels) << shifts
        )
        return token_idx, first_leaves * 64 + shifts, labels

    def _with_priors(self, slots: np.ndarray, leaves: np.ndarray) -> "TokenTree":
        """Return a copy with priors computed for all ancestors of the given leaves."""
        token_idx, nodes, _ = self._paths(slots, leaves)
        nodes, unique_idx = np.unique(nodes, return_index=True)
        first_leaves, shifts = np.divmod(nodes[:, None], 64)
        edges = first_leaves + (np.arange(SLOTS_PER_CLASS + 1) << shifts)
        masses = self._between(
            np.minimum(edges, self.slot_bounds[slots[token_idx[unique_idx]] + 1, None])
        )
        masses = np.vstack([masses, np.ones(SLOTS_PER_CLASS)])
        priors = (masses / np.einsum("nk->n", masses)[:, None]).astype(np.float32)
        return replace(self, uneven=pd.Index(nodes), priors=priors)

    def _between(self, edges: np.ndarray) -> np.ndarray:
        return np.diff(np.interp(edges, self.corners, self.masses))


def aligned_copy(weights: np.ndarray) -> np.ndarray:
    """Return a copy aligned so that each row occupies one cache line instead of straddling two."""
    row_bytes = weights[0].nbytes
    buffer = np.empty(weights.nbytes + row_bytes, np.uint8)
    offset = -buffer.ctypes.data % row_bytes
    aligned = (
        buffer[offset : offset + weights.nbytes]
        .view(weights.dtype)
        .reshape(weights.shape)
    )
    aligned[:] = weights
    return aligned


def _factorize_inputs(*inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group tokens by input hash. Return each token's code and one token index per code."""
    hashes = np.zeros(len(inputs[0]), np.uint64)
    for values in inputs:
        hashes *= GOLDEN_RATIO_64
        hashes += values.astype(np.uint64)
    codes, uniques = pd.factorize(hashes)
    unique_idx = np.empty(len(uniques), np.intp)
    unique_idx[codes] = np.arange(len(codes))
    return codes, unique_idx


def _update_usage_counts(
    rows: np.ndarray, usage_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add a batch's rows to `usage_counts`. Return negated learning rates and a duplicate mask."""
    flat_rows = rows.ravel()
    positions = np.arange(rows.size, dtype=usage_counts.dtype)
    previous_counts = usage_counts.take(flat_rows, mode="clip")
    # Reuse the counters as scratch space. Writing in reverse leaves each row's first position.
    usage_counts.put(flat_rows[::-1], positions[::-1], mode="clip")
    first_positions = usage_counts.take(flat_rows, mode="clip")
    batch_counts = np.bincount(first_positions).take(first_positions, mode="clip")
    usage_counts[flat_rows] = previous_counts + batch_counts
    divisors = previous_counts / DECAY
    divisors += DAMPING
    divisors += batch_counts
    rates = np.divide(-1, divisors, out=divisors).astype(np.float32)
    return rates.reshape(rows.shape), (first_positions != positions).reshape(rows.shape)


def _expand_to_rows(values: np.ndarray) -> np.ndarray:
    """Repeat each value across a full row, which makes arithmetic faster than broadcasting."""
    return values.repeat(SLOTS_PER_CLASS).reshape(*values.shape, SLOTS_PER_CLASS)


def _unnormalized_probabilities(
    terms: Iterator[np.ndarray], priors: np.ndarray
) -> np.ndarray:
    """Compute ``priors * exp(sum(terms))``."""
    logits = next(terms) + next(terms)
    for term in terms:
        logits += term
    scores = np.exp(logits, out=logits)
    scores *= priors
    return scores


@dataclass(frozen=True)
class MaxEnt:
    """Maximum-entropy model backed by a hashed weight table.

    The row count of `weights` is a power of two. The first half predicts slots, and the second
    half predicts tokens within a slot.
    """

    weights: np.ndarray
    tree: TokenTree

    def log_lifts(
        self, features: np.ndarray, slots: np.ndarray, leaves: np.ndarray
    ) -> np.ndarray:
        """Return the natural logarithm of P(token | history) / P(token) for each token."""
        codes, unique_idx = _factorize_inputs(*features, slots, leaves)
        unique_inputs = (
            values.take(unique_idx, axis=-1) for values in (features, slots, leaves)
        )
        log_ratios = np.zeros(len(unique_idx))
        for token_idx, _, priors, scores, targets in self._steps(*unique_inputs):
            probabilities = scores.take(targets) / np.einsum("tk->t", scores)
            ratios = probabilities.astype(float) / priors.take(targets)
            np.add.at(log_ratios, token_idx, np.log(ratios))
        return log_ratios[codes]

    def descend(
        self,
        features: np.ndarray,
        slots: np.ndarray,
        leaves: np.ndarray,
        usage_counts: np.ndarray,
    ) -> None:
        """Run mini-batch SGD on the tokens, updating the weights and `usage_counts` in place."""
        for _, rows, priors, targets in self._softmaxes(features, slots, leaves):
            batch_weights = self.weights.take(rows, axis=0, mode="clip")
            errors = _unnormalized_probabilities(iter(batch_weights), priors)
            errors /= _expand_to_rows(np.einsum("tk->t", errors))
            errors.ravel()[targets] -= 1
            self._change(rows, batch_weights, errors, usage_counts)

    def _change(
        self,
        rows: np.ndarray,
        batch_weights: np.ndarray,
        errors: np.ndarray,
        usage_counts: np.ndarray,
    ) -> None:
        """Apply one gradient update to `rows`, whose pre-update values are `batch_weights`.

        A row's first update is a single whole-row write; only duplicates are scatter-added. The
        whole-row writes of duplicates are redirected to a scratch row in the inactive half of the
        table, which is cheaper than filtering them out.
        """
        row_dtype = np.dtype((np.void, self.weights[0].nbytes))
        scratch_row = rows[0, 0] ^ len(self.weights) // 2
        scratch_backup = self.weights[scratch_row].copy()
        deferred_updates = []
        for feature_rows, weights, rates, is_duplicate in zip(
            rows, batch_weights, *_update_usage_counts(rows, usage_counts)
        ):
            updates = _expand_to_rows(rates)
            duplicate_idx = np.flatnonzero(is_duplicate)
            dest_rows = feature_rows.copy()
            updates *= errors
            deferred_updates.append(
                (
                    feature_rows[duplicate_idx],
                    updates.take(duplicate_idx, axis=0, mode="clip"),
                )
            )
            updates += weights
            dest_rows[duplicate_idx] = scratch_row
            self.weights.view(row_dtype).put(
                dest_rows, updates.view(row_dtype), mode="clip"
            )
        self.weights[scratch_row] = scratch_backup
        # Adding pairs of weights as complex numbers halves the number of scattered writes.
        columns = list(self.weights.view(np.complex64).T)
        for duplicate_rows, updates in deferred_updates:
            for column, column_updates in zip(columns, updates.view(np.complex64).T):
                np.add.at(column, duplicate_rows, column_updates)

    def _steps(
        self, features: np.ndarray, slots: np.ndarray, leaves: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each batch's token indices, rows, priors, unnormalized scores and targets."""
        for token_idx, rows, priors, targets in self._softmaxes(
            features, slots, leaves
        ):
            terms = (
                self.weights.take(feature_rows, axis=0, mode="clip")
                for feature_rows in rows
            )
            yield token_idx, rows, priors, _unnormalized_probabilities(
                terms, priors
            ), targets

    def _softmaxes(
        self, features: np.ndarray, slots: np.ndarray, leaves: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the token index, weight rows, priors and target of every softmax, in batches.

        No softmax uses both halves of the weight table, so the halves are processed one at a time
        for cache locality.
        """
        masses = self.tree.slot_masses.reshape(N_CLASSES, SLOTS_PER_CLASS)
        masses = np.vstack([masses.sum(axis=1), masses])
        prior_table = (masses / masses.sum(axis=1, keepdims=True)).astype(np.float32)

        def get_slot_choices(
            slots: np.ndarray, _leaves: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            classes = slots >> _BITS_PER_LEVEL
            slot_offsets = slots & (SLOTS_PER_CLASS - 1)
            node_ids = np.append(np.zeros_like(classes), 1 + classes)
            tiled_idx = np.tile(np.arange(len(classes)), 2)
            return (
                tiled_idx,
                node_ids,
                prior_table.take(node_ids, axis=0),
                np.append(classes, slot_offsets),
            )

        half_size = len(self.weights) // 2
        for row_offset, get_choices in (
            (0, get_slot_choices),
            (half_size, self.tree.choices),
        ):
            for batch_start in range(0, len(slots), TOKENS_PER_STEP):
                batch = slice(batch_start, batch_start + TOKENS_PER_STEP)
                token_idx, nodes, priors, labels = get_choices(
                    slots[batch], leaves[batch]
                )
                token_idx += batch_start
                rows = features.take(token_idx, axis=1, mode="clip")
                rows += nodes
                rows &= half_size - 1
                rows += row_offset
                if len(token_idx):
                    targets = np.arange(0, priors.size, SLOTS_PER_CLASS) + labels
                    yield token_idx, rows, priors, targets
