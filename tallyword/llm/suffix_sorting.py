"""Deep-shallow suffix sorting by a fixed-length prefix (Manzini and Ferragina, 2004).

Multikey quicksort orders the suffixes by a short prefix, which resolves most of them. Suffixes that still tie tend
to share a much longer prefix, so each tied group is inserted into a blind trie: a suffix is located using only the
bytes at branching nodes, then compared in full with a single other suffix. All groups are processed in lockstep.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyword.llm.arrays import (
    changes,
    factorize,
    first_occurrence_mask,
    mix_hash,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from tallyword.llm.texts import uint64_windows

SHALLOW_BYTES = 16


def sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `data` that start at the offsets `suffixes` by their first `length` bytes.

    Every suffix must have at least `length` bytes. Each run of equal `buckets` is sorted independently, and the sort
    is stable. Returns the permutation and a mask of the positions whose suffix differs from the previous one.
    """
    shallow_depth = min(SHALLOW_BYTES, (length - 1) // 8 * 8)
    order, is_run_start = _multikey_quicksort(
        data, suffixes, changes(buckets), shallow_depth
    )
    starts, sizes = find_runs(is_run_start)
    starts = starts[sizes > 1]
    sizes = sizes[sizes > 1]
    if len(starts):
        tied = concat_ranges(starts, sizes)
        ranks = _BlindTries(
            data, suffixes[order[tied]] + shallow_depth, sizes, length - shallow_depth
        ).ranks()
        rank_order = np.argsort(ranks, kind="stable")
        order[tied], is_run_start[tied] = order[tied[rank_order]], changes(
            ranks[rank_order]
        )
    return order, is_run_start


def _multikey_quicksort(
    data: np.ndarray, suffixes: np.ndarray, is_run_start: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Three-way partition ranges around an 8-byte pivot. Only the equal partition advances to the next 8 bytes."""
    key_windows = uint64_windows(data, ">").astype(np.uint64)
    order = np.arange(len(suffixes))
    starts, sizes = find_runs(is_run_start)
    depths = np.zeros(len(starts), np.int64)
    while len(unsorted := np.flatnonzero((sizes > 1) & (depths < limit))):
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        suffix_indices = order[concat_ranges(starts, sizes)]
        keys = key_windows[suffixes[suffix_indices] + depths.repeat(sizes)]
        offsets = lengths_to_offsets(sizes)
        pivots = keys[
            offsets[:-1] + (mix_hash(starts + sizes) >> 1).view(np.int64) % sizes
        ].repeat(sizes)
        partitions = []
        for mask, depth_step in (
            (keys < pivots, 0),
            (keys == pivots, 8),
            (keys > pivots, 0),
        ):
            selected = np.flatnonzero(mask)
            counts = np.diff(np.searchsorted(selected, offsets))
            order[concat_ranges(starts, counts)] = suffix_indices[selected]
            is_run_start[starts[counts > 0]] = True
            partitions.append((starts, counts, depths + depth_step))
            starts = starts + counts
        starts, sizes, depths = map(np.concatenate, zip(*partitions))
    return order, is_run_start


class _BlindTries:
    """One compressed trie per group of equal-length strings. Each edge stores only its first byte.

    The first nodes are the roots, at depth -1, each with a single child. Leaves are at depth `length`. Every node
    references one representative string from its subtree.
    """

    def __init__(
        self,
        data: np.ndarray,
        strings: np.ndarray,
        group_sizes: np.ndarray,
        length: int,
    ):
        self.data = data
        self.strings = strings
        self.length = length
        self.depth, self.parent, self.sample, self.root = np.zeros(
            (4, 2 * len(strings)), np.int64
        )
        self.size = 0
        self.roots = np.arange(len(group_sizes))
        self.root[self.roots] = self.roots
        group_starts = lengths_to_offsets(group_sizes)[:-1]
        self._add(self.roots, -1, strings[group_starts])
        self.leaf = np.full(len(strings), -1)
        self.leaf[group_starts] = self._add(self.roots, length, strings[group_starts])

        pending = np.flatnonzero(self.leaf < 0)
        ancestors = self.roots.repeat(group_sizes)[pending]
        while len(pending):
            pending, ancestors = self._insert(pending, ancestors)

    def ranks(self) -> np.ndarray:
        """Return the rank of each string's leaf in a left-to-right traversal of the tries."""
        edges, children = self._edges(self.roots)
        degree = np.bincount(edges >> 8, minlength=self.size)
        child_offsets = lengths_to_offsets(degree)
        frontier = self.roots
        while (frontier_degrees := degree[frontier]).any():
            frontier_children = children[
                concat_ranges(child_offsets[frontier], frontier_degrees)
            ]
            frontier = frontier.repeat(np.maximum(frontier_degrees, 1))
            frontier[degree[frontier] > 0] = frontier_children
        leaf_ranks = np.empty(self.size, np.int64)
        leaf_ranks[frontier] = np.arange(len(frontier))
        return leaf_ranks[self.leaf]

    def _insert(
        self, pending: np.ndarray, ancestors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert pending strings below their known ancestor nodes.

        If several strings modify the same edge, only one is inserted and the rest are returned for retry.
        """
        nodes = self._descend(self.strings[pending], ancestors)
        lcp = self._common_prefix(self.strings[pending], self.sample[nodes])
        is_duplicate = lcp == self.length
        self.leaf[pending[is_duplicate]] = nodes[is_duplicate]
        pending = pending[~is_duplicate]
        nodes = nodes[~is_duplicate]
        lcp = lcp[~is_duplicate]
        strings = self.strings[pending]

        active = np.arange(len(nodes))
        while len(
            active := active[self.depth[self.parent[nodes[active]]] >= lcp[active]]
        ):
            nodes[active] = self.parent[nodes[active]]
        needs_split = self.depth[nodes] > lcp
        ancestors = np.where(needs_split, self.parent[nodes], nodes)
        can_insert = first_occurrence_mask(
            factorize(nodes << 9 | np.where(needs_split, 256, self._byte(strings, lcp)))
        )

        splits = np.flatnonzero(can_insert & needs_split)
        branch_nodes = self._add(ancestors[splits], lcp[splits], strings[splits])
        self.parent[nodes[splits]] = branch_nodes
        nodes[splits] = branch_nodes
        self.leaf[pending[can_insert]] = self._add(
            nodes[can_insert], self.length, strings[can_insert]
        )
        return pending[~can_insert], ancestors[~can_insert]

    def _descend(self, strings: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Follow each string's bytes at the branching depths until a leaf is reached or no edge matches."""
        edges, children = self._edges(self.root[nodes])
        active = np.arange(len(nodes))
        while len(active):
            target_edges = self._edge(nodes[active], strings[active])
            positions = np.searchsorted(edges, target_edges).clip(max=len(edges) - 1)
            found = edges[positions] == target_edges
            active = active[found]
            nodes[active] = children[positions[found]]
            active = active[self.depth[nodes[active]] < self.length]
        return nodes

    def _edges(self, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the edges of the given tries, sorted by parent and byte, and their child nodes."""
        root_mask = np.zeros(len(self.roots), bool)
        root_mask[roots] = True
        children = len(self.roots) + np.flatnonzero(
            root_mask[self.root[len(self.roots) : self.size]]
        )
        edges = self._edge(self.parent[children], self.sample[children])
        order = np.argsort(edges)
        return edges[order], children[order]

    def _edge(self, parents: np.ndarray, strings: np.ndarray) -> np.ndarray:
        depths = self.depth[parents]
        return parents << 8 | self._byte(strings, depths) * (depths >= 0)

    def _byte(self, strings: np.ndarray, depths: np.ndarray) -> np.ndarray:
        return self.data[strings + depths].astype(np.int64)

    def _common_prefix(self, strings: np.ndarray, others: np.ndarray) -> np.ndarray:
        windows = sliding_window_view(self.data, self.length)
        mismatch = windows[strings] != windows[others]
        first_mismatch = mismatch.argmax(axis=1)
        return np.where(
            (first_mismatch > 0) | mismatch[:, 0], first_mismatch, self.length
        )

    def _add(
        self, parents: np.ndarray, depths: np.ndarray | int, samples: np.ndarray
    ) -> np.ndarray:
        new_nodes = slice(self.size, self.size + len(parents))
        self.parent[new_nodes], self.depth[new_nodes], self.sample[new_nodes] = (
            parents,
            depths,
            samples,
        )
        self.root[new_nodes] = self.root[parents]
        self.size = new_nodes.stop
        return np.arange(new_nodes.start, new_nodes.stop)
