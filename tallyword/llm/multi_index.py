"""Multi-index hashing for nearest neighbor search in Hamming space (Norouzi, Punjani and Fleet, 2012).

Each binary code is split into m segments, with one hash table per segment. Step s probes table s mod m at radius
s div m. Any code not found by steps 0 to s differs from the query in more than s bits, so a query can stop once its
k-th verified distance is at most s.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import count, pairwise

import numpy as np

from tallyword.llm.arrays import (
    changes,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
    find_runs,
)

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]

PROBES_PER_CHUNK = 1 << 18

_TABLE_BITS = 20
_NO_HIT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Layout:
    """The bit `widths` of a code's segments. A segment's first `prefix` bits select a cell (partition) of its table."""

    widths: tuple[int, ...]
    prefix: int

    @classmethod
    def of(cls, num_bits: int, num_rows: int, num_cells: int = 1) -> "Layout":
        """Choose segments of about log2(`num_rows`) bits, with `num_cells` or slightly more cells per table."""
        prefix = min(_TABLE_BITS, (num_cells - 1).bit_length())
        tables = math.ceil(
            num_bits / min(prefix + _TABLE_BITS, max(4, num_rows.bit_length()))
        )
        return cls(
            tuple(map(len, np.array_split(np.arange(num_bits), tables))),
            min(prefix, num_bits // tables),
        )

    @property
    def tables(self) -> int:
        """The number of hash tables, one per segment."""
        return len(self.widths)

    def suffix(self, table: int) -> int:
        """Return the number of segment bits after the prefix, which distinguish codes within a cell."""
        return self.widths[table] - self.prefix

    def cut(self, codes: np.ndarray) -> np.ndarray:
        """Split codes (rows of bytes) into segments, returning one row per table."""
        segments = np.zeros(
            (self.tables, len(codes)), np.int32 if max(self.widths) < 32 else np.int64
        )
        for values, bounds in zip(
            segments, pairwise(lengths_to_offsets(self.widths).tolist())
        ):
            for bit in range(*bounds):
                values[:] = values << 1 | codes[:, bit // 8] >> bit % 8 & 1
        return segments

    def cells(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's cell id in every table. Ids are unique across tables, with the prefix in the low bits."""
        segments = enumerate(self.cut(codes).astype(np.int64))
        return np.column_stack(
            [
                table << self.prefix | values >> self.suffix(table)
                for table, values in segments
            ]
        )


class MultiIndex:
    """An index over binary codes (rows of bytes). Holds full tables or, given a `layout`, one cell of a larger one."""

    def __init__(self, codes: np.ndarray, layout: Layout | None = None):
        self.size = len(codes)
        self._layout = layout or Layout.of(8 * codes.shape[1], self.size)
        self._segments = self._layout.cut(codes)
        self._tables = {}
        self.verified = 0

    def nearest(self, codes: np.ndarray, k: int) -> Hits:
        """Return the `k` nearest neighbors in full tables as (query index, row, distance). Ties go to the lower row."""
        queries = self._layout.cut(codes)
        top_k = np.full((len(codes), min(k, self.size)), _NO_HIT)
        active = np.arange(len(codes))
        for step in count():
            radius, table = divmod(step, self._layout.tables)
            for query_idx, rows in self._probe(queries, active, table, radius):
                self._verify(queries, query_idx, rows, step, top_k)
            active = active[top_k[active, -1] >> 32 > step]
            if not len(active):
                return (
                    np.arange(len(codes)).repeat(top_k.shape[1]),
                    top_k.ravel() & 0xFFFFFFFF,
                    top_k.ravel() >> 32,
                )

    def found_at(
        self,
        codes: np.ndarray,
        k: int,
        table: int,
        radius: int,
        max_distances: np.ndarray,
    ) -> Hits:
        """Return the top `k` hits in a cell that are first found at this step and within each query's max distance.

        The Hamming distance between a query's prefix and the cell's is subtracted from the query's radius.
        """
        queries = self._layout.cut(codes)
        max_distances = max_distances.astype(np.int64)[:, None]
        top_k = (max_distances + 1 << 32).repeat(k, axis=1)
        prefix_dists = np.bitwise_count(
            (queries[table] ^ self._segments[table, 0]) >> self._layout.suffix(table)
        )
        for dist in np.unique(prefix_dists).tolist():
            for query_idx, rows in self._probe(
                queries, np.flatnonzero(prefix_dists == dist), table, radius - dist
            ):
                self._verify(
                    queries,
                    query_idx,
                    rows,
                    radius * self._layout.tables + table,
                    top_k,
                )
        is_hit = top_k >> 32 <= max_distances
        return is_hit.nonzero()[0], top_k[is_hit] & 0xFFFFFFFF, top_k[is_hit] >> 32

    def _table(self, table: int) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices sorted by segment suffix, and the start offset of each suffix's bucket."""
        if table not in self._tables:
            num_buckets = 1 << self._layout.suffix(table)
            suffixes = self._segments[table] & num_buckets - 1
            self._tables[table] = np.argsort(suffixes), lengths_to_offsets(
                np.bincount(suffixes, minlength=num_buckets)
            )
        return self._tables[table]

    def _probe(
        self, queries: np.ndarray, active: np.ndarray, table: int, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of candidate (query index, row) pairs whose suffixes in `table` are exactly `radius` bits apart."""
        width = self._layout.suffix(table)
        masks, (rows, offsets) = bit_masks(width, radius), self._table(table)
        for query_chunk in slice_by_weight(
            np.full(len(active), len(masks)), PROBES_PER_CHUNK
        ):
            buckets = (
                queries[table, active[query_chunk], None] % (1 << width) ^ masks
            ).ravel()
            sizes = offsets[buckets + 1] - offsets[buckets]
            nonempty = np.flatnonzero(sizes)
            for probe_chunk in slice_by_weight(sizes[nonempty], PROBES_PER_CHUNK):
                probes = nonempty[probe_chunk]
                query_idx = active[query_chunk][probes // len(masks)].repeat(
                    sizes[probes]
                )
                yield query_idx, rows[
                    concat_ranges(offsets[buckets[probes]], sizes[probes])
                ]

    def _verify(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        rows: np.ndarray,
        step: int,
        top_k: np.ndarray,
    ) -> None:
        """Compute full Hamming distances and merge candidates not found by an earlier step into `top_k` in place."""
        self.verified += len(rows)
        distances = np.bitwise_count(
            queries.take(query_idx, axis=1) ^ self._segments.take(rows, axis=1)
        )
        hits = distances.sum(axis=0, dtype=np.int64) << 32 | rows
        candidates = np.flatnonzero(hits < top_k[query_idx, -1])
        match_steps = (
            distances[:, candidates].astype(np.int64) * len(distances)
            + np.arange(len(distances))[:, None]
        )
        unseen = candidates[match_steps.min(axis=0) == step]

        updated = np.unique(query_idx[unseen])
        k = top_k.shape[1]
        hit_queries = np.append(updated.repeat(k), query_idx[unseen])
        hits = np.append(top_k[updated], hits[unseen])
        order = np.lexsort([hits, hit_queries])
        top_k[updated] = hits[order][
            find_runs(changes(hit_queries[order]))[0][:, None] + np.arange(k)
        ]


@cache
def bit_masks(width: int, bits_set: int) -> np.ndarray:
    """Return all `width`-bit integers with exactly `bits_set` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << width)) == bits_set)
