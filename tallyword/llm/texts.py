"""Text batches as flat arrays of bytes and words. Null texts are treated as empty."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyword.llm.arrays import (
    mix_hash,
    lengths_to_offsets,
    slice_by_weight,
    concat_ranges,
)

# Per-row overhead: even an empty text needs memory for its output.
_BYTES_PER_ROW = 256
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `target_bytes` in its `text` column. A text is never split."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in slice_by_weight(
            lengths.astype(np.int64) + _BYTES_PER_ROW, target_bytes
        ):
            yield batch[row_slice]


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets into that buffer."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array. This is the inverse of `to_utf8_buffers`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def disjoint_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract the byte strings between `starts` and `ends`. The ranges must be sorted and non-overlapping."""
    with_gaps = binary_array(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    return with_gaps.take(np.arange(0, len(with_gaps), 2))


def uint64_windows(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return the 8-byte sliding window at each offset as a uint64, zero-padded past the end of `data`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each slice."""
    blocks = uint64_windows(data, "<")
    hashes = mix_hash(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_slices = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_slices] - 1) // 8
    slice_ids = long_slices.repeat(n_tail_blocks)
    offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail_blocks = (
        blocks[starts[slice_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[slice_ids] - offsets, 8)]
    )
    np.add.at(hashes, slice_ids, mix_hash(tail_blocks + mix_hash(offsets)))
    return mix_hash(hashes)


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split `values` into an Arrow array of consecutive lists with the given `lengths`."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


class Words:
    """A batch of texts tokenized on ASCII whitespace.

    Word i is `data[starts[i]:ends[i]]`. Text t has `counts[t]` words, starting at index `offsets[t]`. If `lower` is
    set, the letters A to Z are lowercased.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        self.data, self.bounds = to_utf8_buffers(texts)
        if lower:
            self.data = self.data + (self.data - ord("A") < 26) * np.uint8(32)
        # uint8 subtraction wraps around, so one comparison covers the range from tab to carriage return.
        in_word = (self.data != ord(" ")) & (self.data - ord("\t") > 4)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.arange(len(self.counts)).repeat(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_slices(self.data, self.starts, self.ends - self.starts)
