"""Deep-shallow suffix sorting, based on Manzini and Ferragina (Algorithmica 40, 2004).

Multikey quicksort is fast when suffixes differ early, but slow on long common prefixes. It
therefore stops at a shallow depth, and each group that is still tied is sorted with a blind trie,
which skips a node's common prefix and branches on the first differing byte.

Both recursions run breadth first: one vectorized pass advances every unsorted group.
"""

from typing import NamedTuple

import numpy as np

from claimpost.llm.arrays import (
    lengths_to_bounds,
    sliding_uint64,
    mix64,
    concat_ranges,
    run_bounds,
)

SHALLOW_DEPTH = 16

# Number of bytes that quicksort compares as one key.
_KEY_BYTES = 8
_BYTE_LIMITS = np.array([1 << 8 * count for count in range(_KEY_BYTES)], np.uint64)


class _Groups(NamedTuple):
    """Ranges of the suffix array whose suffixes are known to share their first ``depth`` bytes."""

    first: np.ndarray
    size: np.ndarray
    depth: np.ndarray

    def where(self, mask: np.ndarray) -> "_Groups":
        return _Groups(*(column[mask] for column in self))

    def plus(self, *others: "_Groups") -> "_Groups":
        return _Groups(*map(np.concatenate, zip(self, *others)))


def sort_suffixes(
    content: np.ndarray,
    suffixes: np.ndarray,
    bucket_bounds: np.ndarray,
    max_depth: int,
    shallow_depth: int = SHALLOW_DEPTH,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each bucket of ``suffixes`` (offsets into ``content``) by the first ``max_depth`` bytes.

    Every suffix must be at least that long. Returns the suffix array, and the bounds of each run of
    suffixes that share a bucket and are equal up to that depth.
    """
    suffix_array = _SuffixArray(content, suffixes, bucket_bounds)
    sizes = np.diff(bucket_bounds)
    buckets = _Groups(bucket_bounds[:-1], sizes, np.zeros_like(sizes)).where(sizes > 1)
    tied_groups = suffix_array.multikey_quicksort(
        buckets, min(shallow_depth, max_depth)
    )
    suffix_array.blind_trie_sort(tied_groups, max_depth)
    return suffix_array.positions, np.flatnonzero(suffix_array.is_bound)


class _SuffixArray:
    def __init__(
        self, content: np.ndarray, suffixes: np.ndarray, bucket_bounds: np.ndarray
    ):
        self._content = content
        self._keys = sliding_uint64(content, ">").astype(np.uint64)
        self.positions = suffixes.copy()
        self.is_bound = np.zeros(len(suffixes) + 1, bool)
        self.is_bound[bucket_bounds] = True

    def multikey_quicksort(self, groups: _Groups, max_depth: int) -> _Groups:
        """Partition each group around a pivot; only the equal partition advances to the next key.

        Returns the groups that are still tied when another key would exceed ``max_depth``.
        """
        tied_groups = []
        while groups.size.size:
            is_deep = groups.depth + _KEY_BYTES > max_depth
            tied_groups.append(groups.where(is_deep))
            groups = groups.where(~is_deep)
            indices = concat_ranges(groups.first, groups.size)
            starts = lengths_to_bounds(groups.size)[:-1]
            keys = self._keys[
                self.positions[indices] + np.repeat(groups.depth, groups.size)
            ]
            pivot_hashes = mix64((groups.first + groups.size).astype(np.uint64)) >> 1
            pivots = np.repeat(
                keys[starts + pivot_hashes.astype(np.int64) % groups.size], groups.size
            )
            labels = (keys >= pivots).astype(np.uint8) + (keys > pivots)
            subgroups, subgroup_labels = self._split(groups, indices, labels)
            groups = subgroups._replace(
                depth=subgroups.depth + _KEY_BYTES * (subgroup_labels == 1)
            )
        return groups.plus(*tied_groups)

    def blind_trie_sort(self, nodes: _Groups, max_depth: int) -> None:
        """Sort each group by building its trie top-down, ordering children by branching byte."""
        while (nodes := nodes.where(nodes.depth < max_depth)).size.size:
            indices = concat_ranges(nodes.first, nodes.size)
            starts = lengths_to_bounds(nodes.size)[:-1]
            keys = self._keys[
                self.positions[indices] + np.repeat(nodes.depth, nodes.size)
            ]
            diff_bits = np.bitwise_or.reduceat(
                keys ^ np.repeat(keys[starts], nodes.size), starts
            )
            prefix_lengths = _KEY_BYTES - np.searchsorted(
                _BYTE_LIMITS, diff_bits, "right"
            )
            nodes = nodes._replace(depth=nodes.depth + prefix_lengths)
            branch_nodes = nodes.where((diff_bits != 0) & (nodes.depth < max_depth))
            indices = concat_ranges(branch_nodes.first, branch_nodes.size)
            branch_bytes = self._content[
                self.positions[indices]
                + np.repeat(branch_nodes.depth, branch_nodes.size)
            ]
            children, _ = self._split(branch_nodes, indices, branch_bytes)
            nodes = nodes.where(diff_bits == 0).plus(
                children._replace(depth=children.depth + 1)
            )

    def _split(
        self, groups: _Groups, indices: np.ndarray, labels: np.ndarray
    ) -> tuple[_Groups, np.ndarray]:
        """Sort each group by a one-byte label; return non-singleton subgroups and their labels."""
        sort_keys = np.repeat(np.arange(len(groups.size)) << 8, groups.size) | labels
        order = np.argsort(sort_keys, kind="stable")
        self.positions[indices] = self.positions[indices[order]]
        sort_keys = sort_keys[order]
        bounds = run_bounds(sort_keys)
        self.is_bound[indices[bounds[:-1]]] = True
        sizes = np.diff(bounds)
        starts = bounds[:-1][sizes > 1]
        sizes = sizes[sizes > 1]
        subgroups = _Groups(
            indices[starts], sizes, groups.depth[sort_keys[starts] >> 8]
        )
        return subgroups, sort_keys[starts] & 0xFF
