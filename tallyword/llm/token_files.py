"""A random-access file format for Huffman-coded token ids: any range can be read without decoding from the start.

Files are self-contained and little-endian, with the following sections in order:

    codes        the token ids of all documents, as a single bitstream
    checkpoints  int64: the start bit offset of each token block, and the end bit offset of the last block
    documents    DOCUMENT_DTYPE records
    lengths      uint8: the canonical code length of each token id in the vocabulary
    footer       int64: the first token's corpus offset, tokens per block, and the entry counts of the three tables;
                 uint32: the CRC-32 of those tables; and the 8-byte magic number TOKHUFF1
"""

import struct
from collections.abc import Iterator
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa

from tallyword.llm.arrays import lengths_to_offsets, slice_by_weight
from tallyword.llm.huffman import CanonicalCode

# The checksum is the CRC-32 of the document's token ids as uint32.
DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("n_tokens", "<u4"), ("checksum", "<u4"), ("lacks_id", "?")]
)

_FOOTER = struct.Struct("<5qI8s")
_MAGIC = b"TOKHUFF1"
_ENCODED_AT_ONCE = 1 << 16
_DECODED_AT_ONCE = 1 << 20


class TokenFileWriter:
    """Writes consecutive documents to `sink`, beginning at corpus token offset `start`."""

    def __init__(
        self, sink: pa.NativeFile, code: CanonicalCode, start: int, block_tokens: int
    ):
        self._sink = sink
        self._code = code
        self._start = start
        self._block_tokens = block_tokens
        self._checkpoints = []
        self._documents = [np.empty(0, DOCUMENT_DTYPE)]
        self._tokens = self._bits = self._open_byte = 0

    def write(
        self, doc_ids: pa.Array, n_tokens: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids."""
        token_ids = token_ids.astype("<u4")
        records = np.empty(len(doc_ids), DOCUMENT_DTYPE)
        records["doc_id"], records["lacks_id"], records["n_tokens"] = (
            doc_ids.fill_null(0),
            doc_ids.is_null(),
            n_tokens,
        )
        records["checksum"] = _checksums(token_ids, n_tokens)
        self._documents.append(records)
        for offset in range(0, len(token_ids), _ENCODED_AT_ONCE):
            self._write_codes(token_ids[offset : offset + _ENCODED_AT_ONCE])

    def finish(self) -> np.ndarray:
        """Write the metadata tables and the footer, and return the document records."""
        if self._bits % 8:
            self._sink.write(bytes([self._open_byte]))
        checkpoints = np.concatenate([*self._checkpoints, [self._bits]]).astype("<i8")
        tables = checkpoints, np.concatenate(self._documents), self._code.lengths
        metadata = b"".join(table.tobytes() for table in tables)
        self._sink.write(metadata)
        self._sink.write(
            _FOOTER.pack(
                self._start,
                self._block_tokens,
                *map(len, tables),
                crc32(metadata),
                _MAGIC,
            )
        )
        return tables[1]

    def _write_codes(self, token_ids: np.ndarray) -> None:
        data, offsets = self._code.encode(token_ids, self._bits % 8)
        data[0] |= self._open_byte
        written_bits = self._bits // 8 * 8
        n_full_bytes = offsets[-1] // 8
        self._sink.write(data[:n_full_bytes])
        self._open_byte = data[-1] if n_full_bytes < len(data) else 0
        self._checkpoints.append(
            written_bits
            + offsets[-self._tokens % self._block_tokens : -1 : self._block_tokens]
        )
        self._tokens, self._bits = self._tokens + len(token_ids), written_bits + int(
            offsets[-1]
        )


class TokenFile:
    """Reads a token file covering the corpus token range [`start`, `end`). `documents` holds its document records."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        tables_end = source.size() - _FOOTER.size
        footer = source.read_at(_FOOTER.size, max(tables_end, 0))
        if tables_end < 0 or not footer.endswith(_MAGIC):
            raise ValueError("this is not a complete token file")
        (
            self.start,
            self._block_tokens,
            n_checkpoints,
            n_documents,
            vocab_size,
            checksum,
            _,
        ) = _FOOTER.unpack(footer)
        tables_size = (
            8 * n_checkpoints + DOCUMENT_DTYPE.itemsize * n_documents + vocab_size
        )
        tables = source.read_at(tables_size, tables_end - tables_size)
        if crc32(tables) != checksum:
            raise ValueError("the tables of this token file are damaged")
        self._checkpoints = np.frombuffer(tables, "<i8", n_checkpoints)
        self.documents = np.frombuffer(
            tables, DOCUMENT_DTYPE, n_documents, 8 * n_checkpoints
        )
        self.code = CanonicalCode(
            np.frombuffer(tables, np.uint8, vocab_size, tables_size - vocab_size)
        )
        self.starts = self.start + lengths_to_offsets(self.documents["n_tokens"])
        self.end = int(self.starts[-1])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the corpus range [`start`, `end`), reading only the blocks that contain them."""
        if not self.start <= start <= end <= self.end:
            raise IndexError(
                f"this file holds the ids from {self.start} up to {self.end}"
            )
        first_block, offset_in_block = divmod(start - self.start, self._block_tokens)
        bit_offsets = self._checkpoints[
            first_block : -((self.start - end) // self._block_tokens) + 1
        ]
        first_byte = bit_offsets[0] // 8
        data = self._source.read_at(-(-bit_offsets[-1] // 8) - first_byte, first_byte)
        blocks = self.code.decode(
            data, bit_offsets[:-1] - 8 * first_byte, self._block_tokens
        )
        return blocks.ravel()[offset_in_block : offset_in_block + end - start]

    def read_documents(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield (document slice, concatenated token ids) in batches. Raise ValueError on a checksum mismatch."""
        for doc_slice in slice_by_weight(self.documents["n_tokens"], _DECODED_AT_ONCE):
            token_ids = self.ids(
                self.starts[doc_slice.start], self.starts[doc_slice.stop]
            )
            records = self.documents[doc_slice]
            if not np.array_equal(
                _checksums(token_ids, records["n_tokens"]), records["checksum"]
            ):
                raise ValueError("the ids in this token file are damaged")
            yield doc_slice, token_ids


def _checksums(token_ids: np.ndarray, n_tokens: np.ndarray) -> list[int]:
    return [
        crc32(token_ids[start:end])
        for start, end in pairwise(lengths_to_offsets(n_tokens).tolist())
    ]
