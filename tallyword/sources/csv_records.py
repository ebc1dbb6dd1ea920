"""Vectorized parsing of CSV bytes into records and fields, starting at any line boundary.

A byte's quote state is determined by the runs of consecutive quotes before it. An even-length run preserves the state.
An odd-length run after a comma or newline toggles it. Any other odd-length run resets it to unquoted: it either closes
a quoted field or is literal text, as in `5" pipe`. Such a stray quote therefore does not affect other records.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_QUOTE, _COMMA, _RETURN, _FEED = b'",\r\n'


class ScanResult(NamedTuple):
    """Statistics from scanning a chunk of complete lines with a given initial quote state.

    `records` counts the records that end in the chunk. `end` and `feeds` count the bytes and newlines up to and
    including the last unquoted newline, or are None if there is none.
    """

    ends_inside: bool
    records: int
    end: int | None
    feeds: int | None


class Lines:
    """Parser for a chunk of complete CSV lines. `inside` indicates that the chunk starts within a quoted field."""

    def __init__(self, content: bytes, inside: bool = False):
        self._data = data = np.frombuffer(content, np.uint8)
        self._quotes = np.flatnonzero(data == _QUOTE)
        run_starts = np.flatnonzero(np.diff(self._quotes, prepend=-2) > 1)
        self._runs, self._run_lengths = self._quotes[run_starts], np.diff(
            run_starts, append=len(self._quotes)
        )
        preceding_bytes = data[self._runs - 1]
        is_odd = self._run_lengths % 2 == 1
        self._begins_field = (
            (self._runs == 0) | (preceding_bytes == _COMMA) | (preceding_bytes == _FEED)
        )
        toggle_counts = np.cumsum(np.append(inside, is_odd & self._begins_field))
        resets_state = np.append(False, is_odd & ~self._begins_field)
        # Quote state before each run, followed by the state after the last run.
        self._inside = (
            toggle_counts - np.maximum.accumulate(toggle_counts * resets_state)
        ) % 2 == 1

        self._feeds = np.flatnonzero(data == _FEED)
        self._breaks = self._outside(self._feeds)
        self._returns = (self._breaks > 0) & (data[self._breaks - 1] == _RETURN)
        starts = np.append(0, self._breaks + 1)
        ends = np.append(self._breaks - self._returns, len(data))
        self._starts = starts[starts < ends]
        self._ends = ends[starts < ends]

    def reading(self) -> ScanResult:
        """Return the final quote state and the counts needed to parse subsequent chunks."""
        if not len(self._breaks):
            return ScanResult(bool(self._inside[-1]), 0, None, None)
        end = int(self._breaks[-1]) + 1
        record_count, newline_count = (
            int(np.searchsorted(offsets, end))
            for offsets in (self._starts, self._feeds)
        )
        return ScanResult(bool(self._inside[-1]), record_count, end, newline_count)

    def feeds_before_records(self) -> np.ndarray:
        """Return the number of newlines before each record, including those inside quotes."""
        return np.searchsorted(self._feeds, self._starts)

    def raw_records(self) -> pa.Array:
        """Return the bytes of each record without its line ending. Empty lines are skipped."""
        segments = _to_binary_array(
            self._data,
            np.append(np.column_stack([self._starts, self._ends]), len(self._data)),
        )
        return segments.take(np.arange(0, len(segments), 2))

    def fields(self) -> pa.Array:
        """Return each record's fields as bytes, with enclosing quotes removed and doubled quotes unescaped."""
        lengths = self._run_lengths
        literal_counts = np.where(
            self._inside[:-1],
            lengths // 2,
            np.where(self._begins_field, (lengths - 1) // 2, lengths),
        )
        syntax_quotes = self._quotes[
            self._quotes >= (self._runs + literal_counts).repeat(lengths)
        ]
        commas = self._outside(np.flatnonzero(self._data == _COMMA))
        dropped = np.sort(
            np.concatenate(
                [syntax_quotes, commas, self._breaks, self._breaks[self._returns] - 1]
            )
        )
        ends = np.sort(np.concatenate([commas, self._ends]))
        values = _to_binary_array(
            np.delete(self._data, dropped),
            np.append(0, ends - np.searchsorted(dropped, ends)),
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.searchsorted(ends, self._ends) + 1).astype(np.int32), values
        )

    def _outside(self, offsets: np.ndarray) -> np.ndarray:
        return offsets[~self._inside[np.searchsorted(self._runs, offsets)]]


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
