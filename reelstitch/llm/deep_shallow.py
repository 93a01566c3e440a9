"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) of many buckets at once.

Multikey quicksort orders the suffixes by their first few bytes. Those that still tie share a long
prefix, which quicksort would scan repeatedly, so they are sorted with blind tries. Every step is
vectorized across all buckets.
"""

import numpy as np

from reelstitch.llm.arrays import lengths_to_offsets, find_run_starts

SHALLOW_DEPTH = 16

# Number of bytes in each quicksort comparison key.
KEY_BYTES = 8


def _multikey_quicksort(
    text: np.ndarray, suffixes: np.ndarray, sizes: np.ndarray, depth_limit: int
) -> np.ndarray:
    """Rank suffixes by bucket and first `depth_limit` bytes; ties share the minimum rank.

    Each partition is split three ways around a pivot key (smaller, equal and larger), and only the
    equal partition advances to the next key (Bentley and Sedgewick, 1997).
    """
    keys = np.ndarray(len(text) - KEY_BYTES + 1, ">u8", text, strides=(1,)).astype(
        np.uint64
    )
    ranks = np.empty(len(suffixes), np.int64)
    # The pivot is a partition's last element, so shuffle to avoid the worst case on sorted input.
    active = np.random.default_rng(0).permutation(len(suffixes))
    partition_ids = np.repeat(np.arange(len(sizes)), sizes)[active]
    starts = lengths_to_offsets(sizes)[:-1]
    depths = np.zeros(len(sizes), np.int64)
    while len(active):
        active_keys = keys[suffixes[active] + depths[partition_ids]]
        pivots = np.empty(len(starts), np.uint64)
        pivots[partition_ids] = active_keys
        pivot = pivots[partition_ids]
        partition_ids = (
            3 * partition_ids + (active_keys >= pivot) + (active_keys > pivot)
        )

        sizes = np.bincount(partition_ids, minlength=3 * len(starts))
        n_smaller, n_equal = sizes[0::3], sizes[1::3]
        starts = np.column_stack(
            [starts, starts + n_smaller, starts + n_smaller + n_equal]
        ).ravel()
        depths = np.column_stack([depths, depths + KEY_BYTES, depths]).ravel()
        ranks[active] = starts[partition_ids]

        needs_sorting = (sizes > 1) & (depths < depth_limit)
        remaining = np.flatnonzero(needs_sorting[partition_ids])
        active = active[remaining]
        partition_ids = (np.cumsum(needs_sorting) - 1)[partition_ids[remaining]]
        starts = starts[needs_sorting]
        depths = depths[needs_sorting]
    return ranks


class _BlindTries:
    """Patricia tries over the first `width` bytes of suffixes, one trie for each group.

    A node stores its branching depth and one suffix from its subtree, but no text. A search
    inspects only the bytes at those depths, and is then verified by a single full comparison.
    """

    def __init__(self, text: np.ndarray, width: int, initial_suffixes: np.ndarray):
        self._text, self._width = text, width
        self._prefixes = np.ndarray(
            len(text) - width + 1, f"V{width}", text, strides=(1,)
        )
        self._roots = np.arange(len(initial_suffixes))
        self._trie = self._roots.copy()
        self._sample = initial_suffixes
        self._depth = np.full(len(initial_suffixes), width)
        self._parent = np.full(len(initial_suffixes), -1)

    def insert(self, suffixes: np.ndarray, trie_ids: np.ndarray) -> np.ndarray:
        """Add suffixes to their tries and return their leaves; equal prefixes share a leaf."""
        leaves = trie_ids.copy()
        pending = np.flatnonzero(suffixes != self._sample[trie_ids])
        while len(pending):
            nodes = self._descend(suffixes[pending], trie_ids[pending])
            lcp_lengths = self._common_prefix(suffixes[pending], self._sample[nodes])
            leaves[pending] = nodes
            is_new = lcp_lengths < self._width
            pending = pending[is_new]
            self._branch(suffixes[pending], nodes[is_new], lcp_lengths[is_new])
        return leaves

    def count_before(self, leaves: np.ndarray) -> np.ndarray:
        """For each leaf, count the entries in `leaves` that sort before it in the same trie."""
        subtree_counts = np.zeros(len(self._parent), np.int64)
        nodes = leaves
        while len(nodes):
            np.add.at(subtree_counts, nodes, 1)
            nodes = self._parent[nodes]
            nodes = nodes[nodes >= 0]
        labels, children = self._edges(self._parent >= 0)
        prefix_sums = lengths_to_offsets(subtree_counts[children])
        first_sibling = np.searchsorted(labels, labels & ~0xFF)
        left_counts = np.zeros(len(subtree_counts), np.int64)
        left_counts[children] = prefix_sums[:-1] - prefix_sums[first_sibling]

        counts = np.zeros(len(leaves), np.int64)
        active = np.arange(len(leaves))
        nodes = leaves
        while len(nodes):
            counts[active] += left_counts[nodes]
            nodes = self._parent[nodes]
            active = active[nodes >= 0]
            nodes = nodes[nodes >= 0]
        return counts

    def _label(self, nodes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Encode each suffix's outgoing edge as its node id and the byte at that node's depth."""
        return nodes << 8 | self._text[suffixes + self._depth[nodes]]

    def _edges(self, is_child: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        children = np.flatnonzero(is_child)
        labels = self._label(self._parent[children], self._sample[children])
        order = np.argsort(labels)
        return labels[order], children[order]

    def _descend(self, suffixes: np.ndarray, trie_ids: np.ndarray) -> np.ndarray:
        is_searched = np.zeros(len(self._roots), bool)
        is_searched[trie_ids] = True
        labels, children = self._edges((self._parent >= 0) & is_searched[self._trie])
        nodes = self._roots[trie_ids]
        active = np.flatnonzero(self._depth[nodes] < self._width)
        while len(active):
            target_labels = self._label(nodes[active], suffixes[active])
            edges = np.minimum(np.searchsorted(labels, target_labels), len(labels) - 1)
            has_edge = labels[edges] == target_labels
            active = active[has_edge]
            nodes[active] = children[edges[has_edge]]
            active = active[self._depth[nodes[active]] < self._width]
        return nodes

    def _common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        differs = self._prefixes[left].view(np.uint8) != self._prefixes[right].view(
            np.uint8
        )
        first_diff = differs.reshape(-1, self._width).argmax(axis=1)
        return np.where(
            differs[first_diff + self._width * np.arange(len(left))],
            first_diff,
            self._width,
        )

    def _branch(
        self, suffixes: np.ndarray, nodes: np.ndarray, lcp_lengths: np.ndarray
    ) -> None:
        """Attach new leaves on the paths to `nodes`, where each longest common prefix ends."""
        parent_depth = np.where(self._parent >= 0, self._depth[self._parent], -1)
        while (should_ascend := parent_depth[nodes] >= lcp_lengths).any():
            nodes = np.where(should_ascend, self._parent[nodes], nodes)
        within_edge = self._depth[nodes] > lcp_lengths
        nodes[within_edge] = self._split_edges(
            nodes[within_edge], lcp_lengths[within_edge]
        )
        _, unique_indices = np.unique(self._label(nodes, suffixes), return_index=True)
        parents = nodes[unique_indices]
        self._add(
            self._trie[parents],
            suffixes[unique_indices],
            np.full(len(parents), self._width),
            parents,
        )

    def _split_edges(self, nodes: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """Split the incoming edges of `nodes` at `depths` and return the new internal nodes."""
        split_keys, inverse = np.unique(
            nodes * self._width + depths, return_inverse=True
        )
        children, depths = np.divmod(split_keys, self._width)
        new_nodes = len(self._parent) + np.arange(len(split_keys))
        first_splits = find_run_starts(children)
        parents = new_nodes - 1
        parents[first_splits] = self._parent[children[first_splits]]
        self._roots[self._trie[children[parents < 0]]] = new_nodes[parents < 0]
        np.maximum.at(self._parent, children, new_nodes)
        self._add(self._trie[children], self._sample[children], depths, parents)
        return new_nodes[inverse]

    def _add(self, *fields: np.ndarray) -> None:
        field_pairs = zip((self._trie, self._sample, self._depth, self._parent), fields)
        self._trie, self._sample, self._depth, self._parent = map(
            np.concatenate, field_pairs
        )


def rank_suffixes(
    text: np.ndarray, suffixes: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Return each suffix's rank in the suffix array; ties share the minimum rank.

    `suffixes` are positions in `text`, in consecutive buckets of the given `sizes`. They are sorted
    within each bucket by their first `width` bytes. `width` must be at least `KEY_BYTES`.
    """
    shallow_depth = min(SHALLOW_DEPTH, width - width % KEY_BYTES)
    ranks = _multikey_quicksort(text, suffixes, sizes, shallow_depth)
    has_ties = np.bincount(ranks) > 1
    tied = np.flatnonzero(has_ties[ranks])
    group_ids = (np.cumsum(has_ties) - 1)[ranks[tied]]
    initial_suffixes = np.empty(np.count_nonzero(has_ties), np.int64)
    initial_suffixes[group_ids] = suffixes[tied]
    tries = _BlindTries(text, width, initial_suffixes)
    ranks[tied] += tries.count_before(tries.insert(suffixes[tied], group_ids))
    return ranks
