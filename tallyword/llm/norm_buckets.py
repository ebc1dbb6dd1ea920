"""Candidate pruning for maximum inner product search (Teflioudi et al., 2015).

Vectors are sparse, have positive integer values, and are bucketed by norm. By Cauchy-Schwarz, a query can skip a
bucket whose largest norm is too small to reach its threshold. In the remaining buckets, only the query's largest
entries are scanned, and the contribution of the rest is bounded. Remaining candidates get exact integer products.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from tallyword.llm.arrays import (
    changes,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    sums,
)

# Floating-point bounds are widened by this factor so that rounding errors never prune a tie.
TOLERANCE_FACTOR = 1 + 1e-9

_MIN_NORM_RATIO = 0.9
_ENTRIES_PER_CHUNK = 1 << 19
# Coordinates are scanned until the remaining ones cannot contribute this fraction of the threshold.
_UNREAD_SHARE = 0.5


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors in CSR format: vector i spans `offsets[i]:offsets[i + 1]` of `coordinates` and `values`."""

    offsets: np.ndarray
    coordinates: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of entries in each vector."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The vector (row) index of each entry."""
        return np.arange(len(self)).repeat(self.sizes)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The L2 norm of each vector, scaled up by `TOLERANCE_FACTOR`."""
        return (
            np.sqrt(sums(np.square(self.values, dtype=np.float64), self.offsets))
            * TOLERANCE_FACTOR
        )

    def take(self, indices: np.ndarray | slice) -> "SparseVectors":
        """Return the vectors selected by `indices`."""
        sizes = self.sizes[indices]
        entries = concat_ranges(self.offsets[:-1][indices], sizes)
        return SparseVectors(
            lengths_to_offsets(sizes), self.coordinates[entries], self.values[entries]
        )

    def tails(self, values: np.ndarray) -> np.ndarray:
        """Return the inclusive suffix sums of the per-entry `values` within each vector."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.offsets[1:]][self.owners] - prefix_sums[:-1]


def bucket_slices(vectors: SparseVectors, bucket_rows: int) -> list[slice]:
    """Split vectors already sorted by norm into buckets of bounded size and similar norm."""
    norm_bins = np.floor(np.log(vectors.lengths) / np.log(_MIN_NORM_RATIO))
    is_start = changes(
        norm_bins,
        np.arange(len(vectors)) // bucket_rows,
        vectors.offsets[:-1] // _ENTRIES_PER_CHUNK,
    )
    return [
        slice(start, end)
        for start, end in pairwise([*np.flatnonzero(is_start).tolist(), len(vectors)])
    ]


def find_candidate_queries(
    queries: SparseVectors, thresholds: np.ndarray, max_norm: float
) -> np.ndarray:
    """Return the indices of queries that could reach their threshold with a vector of norm at most `max_norm`."""
    return np.flatnonzero(queries.lengths * max_norm >= thresholds)


class NormBucket:
    """An inverted index, keyed by coordinate, over vectors of similar norm. Coordinates must be less than `width`."""

    def __init__(self, vectors: SparseVectors, width: int):
        self._size = len(vectors)
        self._lengths = vectors.lengths
        keys = vectors.coordinates * self._size + vectors.owners
        sort_idx = np.argsort(keys)
        self._keys = keys[sort_idx]
        self._owners = vectors.owners[sort_idx]
        self._values = vectors.values[sort_idx]
        self._holders = np.bincount(vectors.coordinates, minlength=width)
        self._lists = lengths_to_offsets(self._holders)
        self._peaks = np.zeros(width, np.int64)
        np.maximum.at(self._peaks, vectors.coordinates, vectors.values)

    def matches(
        self, queries: SparseVectors, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield query indices, vector indices and exact products for all pairs reaching a query's positive threshold."""
        query_costs = (
            sums(self._holders[queries.coordinates], queries.offsets) + self._size
        )
        for chunk in slice_by_weight(query_costs, _ENTRIES_PER_CHUNK):
            query_idx, vector_idx = self.survivors(
                queries.take(chunk), thresholds[chunk]
            )
            query_idx += chunk.start
            for pairs in slice_by_weight(queries.sizes[query_idx], _ENTRIES_PER_CHUNK):
                products = self._products(
                    queries.take(query_idx[pairs]), vector_idx[pairs]
                )
                is_match = products >= thresholds[query_idx[pairs]]
                yield query_idx[pairs][is_match], vector_idx[pairs][is_match], products[
                    is_match
                ]

    def survivors(
        self, queries: SparseVectors, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and vector indices of unpruned pairs. Each query should list its largest entries first.

        The contribution of unscanned coordinates is bounded both by the product of the two residual norms and by using
        the bucket's maximum value at each coordinate. Vectors with none of the scanned coordinates are thus skipped.
        """
        squares = np.square(queries.values)
        max_products = queries.values * self._peaks[queries.coordinates]
        suffix_bounds = np.minimum(
            np.sqrt(queries.tails(squares)) * self._lengths.max(),
            queries.tails(max_products),
        )
        is_scanned = suffix_bounds >= _UNREAD_SHARE * thresholds[queries.owners]
        query_residual_sq, max_residual = (
            sums(terms * ~is_scanned, queries.offsets)
            for terms in (squares, max_products)
        )

        posting_counts = self._holders[queries.coordinates[is_scanned]]
        postings = concat_ranges(
            self._lists[queries.coordinates[is_scanned]], posting_counts
        )
        pair_keys = (
            queries.owners[is_scanned].repeat(posting_counts) * self._size
            + self._owners[postings]
        )
        values = self._values[postings]
        partial_sums = np.bincount(
            pair_keys, queries.values[is_scanned].repeat(posting_counts) * values
        )
        candidates = np.flatnonzero(partial_sums)
        query_idx, vector_idx = np.divmod(candidates, self._size)

        vector_residual_sq = (
            np.square(self._lengths[vector_idx])
            - np.bincount(pair_keys, np.square(values))[candidates]
        )
        upper_bounds = partial_sums[candidates] + np.minimum(
            np.sqrt(query_residual_sq[query_idx] * vector_residual_sq),
            max_residual[query_idx],
        )
        may_match = upper_bounds * TOLERANCE_FACTOR >= thresholds[query_idx]
        return query_idx[may_match], vector_idx[may_match]

    def _products(self, queries: SparseVectors, vector_idx: np.ndarray) -> np.ndarray:
        lookup_keys = queries.coordinates * self._size + vector_idx[queries.owners]
        positions = np.searchsorted(self._keys, lookup_keys).clip(
            max=len(self._keys) - 1
        )
        return sums(
            queries.values
            * self._values[positions]
            * (self._keys[positions] == lookup_keys),
            queries.offsets,
        )
