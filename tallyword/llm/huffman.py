"""Length-limited canonical Huffman codes with vectorized encoding and decoding. Bit order is MSB-first."""

from functools import cached_property

import numpy as np

from tallyword.llm.arrays import changes, lengths_to_offsets

# A code of this length fits in a four-byte window at any bit offset within the first byte.
MAX_CODE_BITS = 24


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` using package-merge (Larmore and Hirschberg, 1990).

    Unused symbols get length 0 (no code). If only one symbol is used, it gets a one-bit code.
    """
    used = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used) > 1 << max_bits:
        raise ValueError(
            f"cannot give {len(used)} symbols codes of at most {max_bits} bits, {MAX_CODE_BITS} at most"
        )
    sorted_symbols = used[np.argsort(counts[used], kind="stable")]
    weights = counts[sorted_symbols].astype(np.int64)
    packages, symbol_masks = weights[:0], []
    for _ in range(max_bits):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        symbol_masks.append(order < len(weights))
        packages = items[order[: len(items) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_items = max(2 * len(used) - 2, len(used))
    for is_symbol in reversed(symbol_masks):
        n_symbols = int(is_symbol[:n_items].sum())
        lengths[sorted_symbols[:n_symbols]] += 1
        n_items = 2 * (n_items - n_symbols)
    return lengths


class CanonicalCode:
    """A canonical prefix code, fully determined by `lengths`. Codes are assigned in order of length, then symbol."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._longest = int(lengths.max(initial=1))
        self._in_order = np.argsort(lengths, kind="stable")[
            np.count_nonzero(lengths == 0) :
        ]
        # Number of maximum-length bit patterns that have each code as a prefix.
        self._patterns = 1 << (self._longest - lengths[self._in_order].astype(np.int64))
        if self._longest > MAX_CODE_BITS or self._patterns.sum() > 1 << self._longest:
            raise ValueError("these are not the lengths of a prefix code")

    def encode(
        self, symbols: np.ndarray, first_bit: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode `symbols`, left-padded with `first_bit` (< 8) zero bits.

        Returns the bytes and the bit offsets: the start of each code, followed by the end of the last.
        """
        lengths = self.lengths.take(symbols)
        if not lengths.all():
            raise ValueError("a symbol has no code")
        offsets = lengths_to_offsets(lengths) + first_bit
        # Codes starting in the same 32-bit word are summed into 64 bits; the low half carries over to the next word.
        shifted = self._leading_codes.take(symbols) >> (offsets[:-1] & 31).view(
            np.uint64
        )
        merged = np.add.reduceat(shifted, np.flatnonzero(changes(offsets[:-1] >> 5)))
        words = np.append(merged >> 32, np.uint64(0))
        words[1:] |= merged & 0xFFFFFFFF
        return words.astype(">u4").view(np.uint8)[: -(-offsets[-1] // 8)], offsets

    def decode(self, data: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """Decode a row of `count` symbols from each bit offset in `checkpoints`, vectorized across offsets.

        Each step decodes the next bits with a lookup table. Symbols decoded past the end of `data` are undefined.
        """
        padded = np.frombuffer(bytes(data) + bytes(4), np.uint8)
        windows = np.ndarray(len(data) + 1, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        entries = np.empty((count, len(checkpoints)), np.uint32)
        positions = checkpoints.astype(np.int64)
        for step_entries in entries:
            lookahead = windows.take(positions >> 3, mode="clip") << (
                positions & 7
            ).astype(np.uint32)
            self._table.take(
                lookahead >> (32 - self._longest), out=step_entries, mode="clip"
            )
            positions += step_entries & 31
        return entries.T >> 5

    @cached_property
    def _leading_codes(self) -> np.ndarray:
        """Each symbol's code, left-aligned in a 64-bit word."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._in_order] = lengths_to_offsets(self._patterns)[:-1].astype(
            np.uint64
        ) << (64 - self._longest)
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """Lookup table from each bit pattern to its first symbol, with the code length packed in the low five bits."""
        return (
            (self._in_order << 5 | self.lengths[self._in_order])
            .astype(np.uint32)
            .repeat(self._patterns)
        )
