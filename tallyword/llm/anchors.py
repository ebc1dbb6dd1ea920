"""Split texts into segments whose windows share an anchor (minimizers: Roberts et al., 2004).

A window is a fixed number of consecutive bytes. Its anchor is the minimum hash among its substrings of about a third
of that length. Identical windows have the same anchor regardless of position, and adjacent windows usually do too.
"""

import numpy as np
import pyarrow as pa

from tallyword.llm.arrays import changes, mix_hash, find_runs
from tallyword.llm.texts import to_utf8_buffers

MAX_WINDOW_BYTES = _WINDOWS_AT_ONCE = 1 << 15
_POSITION_MASK = np.uint64(2 * _WINDOWS_AT_ONCE - 1)
# Periodic text has a single anchor throughout, so it is split after roughly this many windows.
_SEGMENT_WINDOWS = 1 << 12
_BYTE_HASHES = mix_hash(np.arange(256))
_MULTIPLIER = _BYTE_HASHES[0] | np.uint64(1)


def compute_anchor_segments(texts: pa.Array, length: int) -> dict[str, np.ndarray]:
    """Group each text's `length`-byte windows into runs with the same anchor. Every window is in exactly one run.

    Return each run's row, start, window count and anchor. Only runs marked `periodic` can contain duplicate windows.
    """
    data, offsets = to_utf8_buffers(texts)
    num_windows = max(0, len(data) - length + 1)
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for chunk_offset in range(0, num_windows, _WINDOWS_AT_ONCE):
        chunk_starts, chunk_anchors = _anchor_runs(
            data[chunk_offset : chunk_offset + _WINDOWS_AT_ONCE + length - 1], length
        )
        starts.append(chunk_offset + chunk_starts)
        anchors.append(chunk_anchors)
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)

    boundaries = np.sort(
        np.concatenate([starts, offsets, offsets - length + 1]).clip(0, num_windows)
    )
    boundaries = boundaries[changes(boundaries)]
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    within_text = boundaries[:-1] + length <= offsets[rows + 1]
    segment_starts = boundaries[:-1][within_text]
    segment_ends = boundaries[1:][within_text]
    rows = rows[within_text]
    anchors = anchors[np.searchsorted(starts, segment_starts, "right") - 1]

    run_starts, run_lengths = find_runs(
        changes(rows, anchors, segment_starts // _SEGMENT_WINDOWS)
    )
    return {
        "row": rows[run_starts],
        "start": (segment_starts[run_starts] - offsets[rows[run_starts]]).astype(
            np.int32
        ),
        "windows": (
            segment_ends[run_starts + run_lengths - 1] - segment_starts[run_starts]
        ).astype(np.int32),
        "anchor": mix_hash(anchors[run_starts]).view(np.int64),
        "periodic": run_lengths > 1,
    }


def _anchor_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the leftmost minimizer changes, and the minimizer's hash at each."""
    hashes, span = _BYTE_HASHES.take(data), 1
    while 2 * span <= length // 3:
        combined = hashes[:-span] * _MULTIPLIER
        combined ^= combined >> 29
        combined += hashes[span:]
        hashes, span = combined, 2 * span

    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width, target_width = 1, length - span + 1
    while width < target_width:
        step = min(width, target_width - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    starts = np.flatnonzero(changes(minimizers))
    return starts, hashes[minimizers[starts] & _POSITION_MASK]
