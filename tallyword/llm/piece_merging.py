"""Vectorized SentencePiece BPE encoding with BPE-dropout (Provilkov et al., 2020).

Adjacent symbols that form a piece are kept in a priority queue. The highest-scoring pair, leftmost on ties, is popped
and merged unless hash-based dropout skips it. Text is split at boundaries that no piece can span. Each resulting
segment has its own queue, and all queues advance together in one vectorized step.
"""

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tallyword.llm.arrays import (
    LookupTable,
    mix_hash,
    lengths_to_offsets,
    concat_ranges,
    sums,
)
from tallyword.llm.texts import binary_array, list_array, to_utf8_buffers

_SPACE_MARK = "▁"
_SENTINEL = np.iinfo(np.int64).max
_POSITION_MASK = (1 << 32) - 1
# After this many vectorized steps, the few unfinished segments fall back to sequential, heap-based merging.
_STEPS_TOGETHER = 48
_CHARACTERS_AT_ONCE = 1 << 19
_PROBE_TEXT = "  The ﬁrst\tÜbung,  2½ 語\n"


class PieceCodec:
    """Encodes and decodes with a BPE model that has byte fallback and leaves text unnormalized."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self.size = len(processor)
        piece_bytes = [b""] * self.size
        vocab = {}
        self._byte_ids = np.full(256, processor.unk_id())
        for piece_id in range(self.size):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                piece_bytes[piece_id] = bytes.fromhex(piece[3:5])
                self._byte_ids[piece_bytes[piece_id][0]] = piece_id
            elif not (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                piece_bytes[piece_id], vocab[piece] = piece.encode(), piece_id
        self._spelled = pa.array(piece_bytes, pa.large_binary())

        # The id `size` represents an out-of-vocabulary character.
        char_ids = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        self._symbols = np.full(max(char_ids) + 2, self.size)
        self._symbols[list(char_ids)] = list(char_ids.values())
        self.merges = {
            self.pair(vocab[piece[:split]], vocab[piece[split:]]): piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        self.merge_table = LookupTable(self.merges)
        bigrams = {
            (a, b)
            for piece in vocab
            for a, b in zip(piece, piece[1:])
            if a in vocab and b in vocab
        }
        self._bridges = LookupTable(
            {self.pair(vocab[a], vocab[b]): 1 for a, b in bigrams}
        )
        ranks = np.unique(
            [-processor.get_score(piece_id) for piece_id in range(self.size)],
            return_inverse=True,
        )[1]
        # Indexed by merged piece id. An id of -1 (no such piece) selects the sentinel.
        self.priorities = np.append(ranks << 32, _SENTINEL)

        probe_ids = self.encode(pa.array([_PROBE_TEXT]), np.zeros(1, np.int64), 0.0)
        if probe_ids.to_pylist() != [processor.encode(_PROBE_TEXT)] or self.decode(
            probe_ids
        ).to_pylist() != [_PROBE_TEXT.encode()]:
            raise ValueError(
                "this is not a BPE model with byte fallback, a leading space and no normalization"
            )

    def pair(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
        """Pack two symbol ids into a single integer key."""
        return left * (self.size + 1) + right

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        """Encode each text as a list of ids. Dropout is determined by the text's key, position and symbol pair."""
        texts = texts.fill_null("")
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        data = to_utf8_buffers(prefixed)[0]
        lengths = pc.utf8_length(prefixed).to_numpy().astype(np.int64)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(lengths)
        salts = mix_hash(keys).view(np.int64)
        ids = [np.empty(0, np.int32)]
        counts = np.zeros(len(texts), np.int64)
        start = 0
        chunk_size = _CHARACTERS_AT_ONCE
        while start < len(code_points):
            symbols = self._symbols.take(
                code_points[start : start + chunk_size], mode="clip"
            )
            is_boundary = np.ones(len(symbols) + 1, bool)
            is_boundary[1:-1] = self._bridges[self.pair(symbols[:-1], symbols[1:])] < 0
            is_boundary[(offsets - start).clip(0, len(symbols))] = True
            # End the chunk at a boundary that no piece can span. If there is none, retry with a larger chunk.
            length = (
                len(symbols)
                if start + chunk_size >= len(code_points)
                else np.flatnonzero(is_boundary[:-1])[-1]
            )
            if length:
                symbols = symbols[:length]
                bounds = offsets.clip(start, start + length)
                salted_positions = concat_ranges(
                    salts + bounds[:-1] - offsets[:-1], np.diff(bounds)
                )
                _MergeQueue(
                    self,
                    symbols,
                    is_boundary[: length + 1],
                    mix_hash(salted_positions),
                    dropout,
                ).work_off()
                chunk_ids, id_counts = self._with_byte_fallback(
                    symbols, code_points[start : start + length]
                )
                ids.append(chunk_ids)
                counts += sums(id_counts, bounds - start)
            start = start + length
            chunk_size = _CHARACTERS_AT_ONCE if length else 2 * chunk_size
        return list_array(np.concatenate(ids), counts)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, ignoring control ids, nulls and out-of-range ids."""
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, self.size)), ids, None
        )
        data, offsets = to_utf8_buffers(self._spelled.take(valid_ids))
        prefixed = binary_array(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        return pc.if_else(
            pc.starts_with(prefixed, " "),
            pc.binary_replace_slice(prefixed, 0, 1, ""),
            prefixed,
        )

    def _with_byte_fallback(
        self, symbols: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand out-of-vocabulary characters into byte ids. Return all ids and the id count at each position."""
        unknown = code_points[symbols == self.size]
        id_counts = (symbols >= 0).astype(np.int64)
        id_counts[symbols == self.size] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], unknown, "right"
        )
        ids = symbols.astype(np.int32).repeat(id_counts)
        ids[ids == self.size] = self._byte_ids[
            np.frombuffer(unknown.tobytes().decode("utf-32-le").encode(), np.uint8)
        ]
        return ids, id_counts


class _MergeQueue:
    """Merges `symbols` in place. A merged id is stored at its first character's position; the others are set to -1."""

    def __init__(
        self,
        codec: PieceCodec,
        symbols: np.ndarray,
        is_boundary: np.ndarray,
        salts: np.ndarray,
        dropout: float,
    ):
        self.codec = codec
        self.symbols = symbols
        self.salts = salts
        self.skip_below = round(dropout * 2**32)
        positions = np.arange(len(symbols))
        self.before = np.where(is_boundary[:-1], -1, positions - 1)
        self.after = np.where(is_boundary[1:], -1, positions + 1)
        self.stretches = np.flatnonzero(is_boundary[:-1])
        self.merged = np.full(len(symbols), -1)
        self.entries = np.full(len(symbols), _SENTINEL)
        self._propose(np.flatnonzero(~is_boundary[1:]))

    def work_off(self) -> None:
        segment_starts = self.stretches
        for _ in range(_STEPS_TOGETHER):
            best_entries = np.minimum.reduceat(self.entries, segment_starts)
            active = np.flatnonzero(best_entries != _SENTINEL)
            if not len(active):
                return
            segment_starts = segment_starts[active]
            self._step(best_entries[active] & _POSITION_MASK)
        self._finish_by_heap()

    def _propose(self, positions: np.ndarray) -> None:
        merged_ids = self.codec.merge_table[self._pairs(positions)]
        self.merged[positions], self.entries[positions] = (
            merged_ids,
            self.codec.priorities[merged_ids] | positions,
        )

    def _pairs(self, positions: np.ndarray | int) -> np.ndarray:
        return self.codec.pair(
            self.symbols[positions], self.symbols[self.after[positions]]
        )

    def _is_skipped(self, positions: np.ndarray) -> np.ndarray:
        return (
            mix_hash(self.salts[positions] + self._pairs(positions).view(np.uint64))
            >> 32
            < self.skip_below
        )

    def _step(self, positions: np.ndarray) -> None:
        self.entries[positions] = _SENTINEL
        positions = positions[~self._is_skipped(positions)]
        right = self.after[positions]
        self.symbols[positions], self.symbols[right], self.entries[right] = (
            self.merged[positions],
            -1,
            _SENTINEL,
        )
        self.after[positions] = next_positions = self.after[right]
        with_next = np.flatnonzero(next_positions >= 0)
        prev_positions = self.before[positions]
        self.before[next_positions[with_next]] = positions[with_next]
        self._propose(
            np.concatenate([prev_positions[prev_positions >= 0], positions[with_next]])
        )

    def _finish_by_heap(self) -> None:
        heap = np.sort(self.entries[self.entries != _SENTINEL]).tolist()
        while heap:
            entry = heapq.heappop(heap)
            position = entry & _POSITION_MASK
            if self.entries[position] != entry:
                continue
            self.entries[position] = _SENTINEL
            if self.skip_below and self._is_skipped(np.array([position]))[0]:
                continue
            right = self.after[position]
            self.symbols[position], self.symbols[right], self.entries[right] = (
                self.merged[position],
                -1,
                _SENTINEL,
            )
            self.after[position] = next_position = self.after[right]
            if next_position >= 0:
                self.before[next_position] = position
            for left in self.before[position], position:
                if left >= 0 and self.after[left] >= 0:
                    self.merged[left] = merged_id = self.codec.merges.get(
                        self._pairs(left), -1
                    )
                    self.entries[left] = self.codec.priorities[merged_id] | left
                    if merged_id >= 0:
                        heapq.heappush(heap, int(self.entries[left]))
