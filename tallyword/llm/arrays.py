"""Vectorized NumPy helpers for batch processing: hashing, run detection and ragged ranges."""

from collections.abc import Iterable, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def hash_columns(columns: Iterable[np.ndarray], num_rows: int) -> np.ndarray:
    """Combine integer columns into one hash per row. Column order matters."""
    hashes = np.zeros(num_rows, np.uint64)
    for column in columns:
        hashes = mix_hash(hashes + column.astype(np.uint64, copy=False))
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always true."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs marked by `is_run_start`."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` between consecutive offsets. The last offset must be `len(values)`. Empty segments sum to 0."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return totals


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as integer codes, assigned from 0 in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def first_occurrence_mask(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each code. The codes must come from `factorize`."""
    return changes(np.maximum.accumulate(codes))


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices, each with a total weight below `limit` when its last item is excluded."""
    starts = np.flatnonzero(changes(lengths_to_offsets(weights)[:-1] // limit)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(weights)])]


class LookupTable:
    """A linear-probing hash table of non-negative integers with vectorized lookups. Missing keys return -1."""

    def __init__(self, entries: Mapping[int, int]):
        self._bits = (8 * len(entries) + 1).bit_length()
        self._keys = np.full((1 << self._bits) + len(entries), -1, np.int64)
        self._values = np.full(len(self._keys), -1, np.int32)
        for slot, (key, value) in zip(
            self._slots(np.fromiter(entries, np.int64)).tolist(), entries.items()
        ):
            while self._keys[slot] >= 0:
                slot += 1
            self._keys[slot], self._values[slot] = key, value

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        slot_keys = self._keys.take(slots)
        unresolved = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(unresolved):
            slots[unresolved] += 1
            slot_keys = self._keys.take(slots[unresolved])
            unresolved = unresolved[(slot_keys != keys[unresolved]) & (slot_keys >= 0)]
        return self._values.take(slots).astype(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _GOLDEN) >> (64 - self._bits)).view(np.int64)
