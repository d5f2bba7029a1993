"""Deep-shallow suffix sorting within a single task.

Follows Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm" (2004).
Multikey quicksort orders suffixes to a shallow depth. Groups that are still tied share long prefixes, and each
is sorted with a blind trie using one full comparison per suffix. Quicksort keeps partitioning groups that are
too large for a trie until they fit. Each step is vectorised across all groups.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stationlake.llm.batches import sizes_to_offsets, concat_ranges

KEY_BYTES = 8

_SHALLOW_BYTES = 16
_TRIE_LEAVES = 32
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


class _BlindTries:
    """One binary trie per group of consecutive suffixes. Internal nodes store only the position of their branch bit.

    Suffix ``i`` is leaf node ``i``, and inserting it creates internal node ``len(starts) + i``. A node's children
    are stored in slots ``2 * node`` and ``2 * node + 1``. Each root is stored in the unused slot of its first leaf.
    """

    def __init__(
        self, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int
    ) -> None:
        self.text = text
        self.starts = starts
        self.bits = 8 * depth
        self.prefixes = sliding_window_view(text, depth)
        self.forks_at = np.full(2 * len(starts), self.bits)
        self.slots = np.zeros(4 * len(starts), np.int64)
        offsets = sizes_to_offsets(sizes)[:-1]
        self.slots[2 * offsets] = offsets
        self.roots = np.repeat(2 * offsets, sizes)
        for i in range(1, sizes.max(initial=0)):
            self._insert(offsets[sizes > i] + i)

    def _bit(self, suffixes: np.ndarray, bit_index: np.ndarray) -> np.ndarray:
        return (
            self.text[self.starts[suffixes] + (bit_index >> 3)] >> (7 - (bit_index & 7))
            & 1
        )

    def _descend(
        self, suffixes: np.ndarray, before_bit: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse nodes that branch before ``before_bit``. Return the final slots and the paths as binary fractions."""
        slots = self.roots[suffixes]
        paths = np.zeros(len(suffixes), np.int64)
        bit_weight = 1 << _TRIE_LEAVES
        limits = np.broadcast_to(before_bit, suffixes.shape)
        active = np.arange(len(suffixes))
        while len(
            active := active[self.forks_at[self.slots[slots[active]]] < limits[active]]
        ):
            nodes = self.slots[slots[active]]
            bit_weight = bit_weight >> 1
            directions = self._bit(suffixes[active], self.forks_at[nodes])
            slots[active] = 2 * nodes + directions
            paths[active] += directions * bit_weight
        return slots, paths

    def _insert(self, suffixes: np.ndarray) -> None:
        leaves = self.slots[self._descend(suffixes, self.bits)[0]]
        mismatches = (
            self.prefixes[self.starts[suffixes]] != self.prefixes[self.starts[leaves]]
        )
        byte_index = mismatches.argmax(axis=1)
        difference = (
            self.text[self.starts[suffixes] + byte_index]
            ^ self.text[self.starts[leaves] + byte_index]
        )
        suffixes = suffixes[difference > 0]
        branch_bits = (8 * byte_index + _LEADING_ZEROS[difference])[difference > 0]
        slots = self._descend(suffixes, branch_bits)[0]
        nodes = len(self.starts) + suffixes
        directions = self._bit(suffixes, branch_bits)
        self.forks_at[nodes] = branch_bits
        self.slots[2 * nodes + directions], self.slots[2 * nodes + 1 - directions] = (
            suffixes,
            self.slots[slots],
        )
        self.slots[slots] = nodes

    def leaf_order(self) -> np.ndarray:
        """Return a sort key for each suffix that orders by trie, then by leaf position from left to right."""
        return (
            self.roots << _TRIE_LEAVES
            | self._descend(np.arange(len(self.starts)), self.bits)[1]
        )


def sort_suffixes(
    text: np.ndarray, starts: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes, within consecutive buckets of the given sizes.

    Returns the stable sort order as indices into ``starts``, and a mask of the sorted suffixes that tie with
    their predecessor. Every suffix must have at least ``depth`` bytes, and ``depth`` must be at least 8.
    """
    keys_by_offset = np.ndarray(
        len(text) - KEY_BYTES + 1, ">u8", text, strides=1
    ).astype(np.uint64)
    order = np.arange(len(starts))
    is_tied = np.zeros(len(starts), bool)
    offsets, sizes, prefix_lengths = (
        sizes_to_offsets(bucket_sizes)[:-1],
        bucket_sizes,
        np.zeros(len(bucket_sizes), np.int64),
    )
    deep_offsets = [offsets[:0]]
    deep_sizes = [sizes[:0]]
    rng = np.random.default_rng(0)
    while len(offsets):
        is_equal = prefix_lengths >= depth
        is_deep = (
            ~is_equal & (prefix_lengths >= _SHALLOW_BYTES) & (sizes <= _TRIE_LEAVES)
        )
        is_tied[concat_ranges(offsets[is_equal] + 1, sizes[is_equal] - 1)] = True
        deep_offsets.append(offsets[is_deep])
        deep_sizes.append(sizes[is_deep])
        offsets, sizes, prefix_lengths = (
            values[~is_equal & ~is_deep] for values in (offsets, sizes, prefix_lengths)
        )

        positions = concat_ranges(offsets, sizes)
        suffixes = order[positions]
        keys = keys_by_offset[
            starts[suffixes]
            + np.repeat(np.minimum(prefix_lengths, depth - KEY_BYTES), sizes)
        ]
        pivots = np.repeat(
            keys[sizes_to_offsets(sizes)[:-1] + rng.integers(sizes)], sizes
        )
        partition_ids = (
            np.repeat(3 * np.arange(len(sizes)), sizes)
            + (keys >= pivots)
            + (keys > pivots)
        )
        order[positions] = suffixes[np.argsort(partition_ids, kind="stable")]
        counts = np.bincount(partition_ids)
        unsorted = np.flatnonzero(counts > 1)
        offsets, sizes = positions[sizes_to_offsets(counts)[unsorted]], counts[unsorted]
        prefix_lengths = prefix_lengths[unsorted // 3] + KEY_BYTES * (unsorted % 3 == 1)

    sizes = np.concatenate(deep_sizes)
    positions = concat_ranges(np.concatenate(deep_offsets), sizes)
    leaf_keys = _BlindTries(text, starts[order[positions]], sizes, depth).leaf_order()
    sort_indices = np.argsort(leaf_keys, kind="stable")
    order[positions], is_tied[positions[1:]] = (
        order[positions][sort_indices],
        np.diff(leaf_keys[sort_indices]) == 0,
    )
    return order, is_tied
