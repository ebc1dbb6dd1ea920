"""A tokenized corpus stored in doc_id order, compressed with one Huffman code built from corpus-wide token counts.

The folder contains files in the `token_files` format and a Parquet table, `index`, with one row per file. The index
is written last and lists only complete files, so partial output from failed tasks is never read.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, get, spark_partition_id

from tallyword.functions.columns import nested_literal
from tallyword.llm.arrays import lengths_to_offsets, find_runs
from tallyword.llm.huffman import CanonicalCode, limited_code_lengths
from tallyword.llm.steps import Columns, map_batches, stored
from tallyword.llm.texts import binary_array, rebatch_by_text_size, to_utf8_buffers
from tallyword.llm.token_files import TokenFile, TokenFileWriter
from tallyword.llm.token_ids import TextEncoder, encoder_for
from tallyword.llm.vocabularies import WORD_TOKENIZER, read_vocabulary
from tallyword.sources import storage
from tallyword.sources.task_files import locate
from tallyword.sources.workspace import WorkingData, new_folder

_INDEX_SCHEMA = """file string, start bigint, n_tokens bigint, n_documents bigint, first_doc_id bigint, last_doc_id bigint,
    file_bytes bigint"""
_TEXT_BYTES_AT_ONCE = 4 << 20
_IDS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes the token files in `folder`."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: str | None = None,
        tokenizer_path: str | None = None,
        end_id: int = 1,
        max_code_bits: int = 20,
        block_tokens: int = 512,
        file_tokens: int = 1 << 27,
    ) -> "TokenStore":
        """Tokenize each text in full, append `end_id`, and write the ids to a new folder in ascending doc_id order.

        Code lengths are capped at `max_code_bits`, so the decoding table has at most 2 ** `max_code_bits` entries. Files
        are seekable every `block_tokens` tokens. Each holds whole documents, up to roughly `file_tokens` tokens in total.

        Null or empty text encodes to just `end_id`, and special token strings are treated as ordinary text. Rows are
        not deduplicated. Null doc_ids sort first, and rows with the same doc_id are ordered by the CRC-32 of their text.
        A text needs roughly ten times its size in worker memory. Empty input produces a store with no token files.
        Other columns are ignored. Texts are shuffled once, for sorting, and tokenized once.
        """
        if end_id < 0 or min(block_tokens, file_tokens) < 1:
            raise ValueError(
                "the end id must not be negative, and blocks and files must hold at least one id"
            )
        spark = documents.sparkSession
        folder = storage.qualify_path(spark, folder or new_folder(spark, "tokens"))
        if storage.exists(spark, f"{folder}/index"):
            raise FileExistsError(f"{folder} already holds token files")
        definition = read_vocabulary(tokenizer_path, WORD_TOKENIZER)
        n_symbols = max(TextEncoder(definition).vocabulary_size, end_id + 1)
        id_type = np.min_scalar_type(n_symbols - 1)

        with WorkingData():
            tokenize = partial(_tokenize, definition, end_id, id_type)
            schema = (
                "doc_id bigint, part int, offset bigint, n_tokens bigint, ids binary"
            )
            tokenized_df = stored(
                map_batches(_in_order(documents), tokenize, schema), "token-ids"
            )
            code = CanonicalCode(
                limited_code_lengths(
                    _count_token_ids(tokenized_df, n_symbols, id_type), max_code_bits
                )
            )
            storage.make_folder(spark, folder)
            write = partial(
                _write_files, folder, code, id_type, block_tokens, file_tokens
            )
            map_batches(
                _with_start_offsets(tokenized_df), write, _INDEX_SCHEMA
            ).write.parquet(f"{folder}/index")
        return cls(spark, folder)

    def files(self) -> DataFrame:
        """Return the file index: file, start, n_tokens, n_documents, first_doc_id, last_doc_id and file_bytes."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def documents(self) -> DataFrame:
        """Decode the files into doc_id, start (global token offset), n_tokens and ids (uint32 bytes)."""
        return self._map_files(
            _read_document_batches,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def sequences(self, length: int) -> DataFrame:
        """Pack all tokens into sequences of `length`, returning a zero-based sequence_id and ids (uint32 bytes).

        Sequences span documents and files, and only the last may be shorter. Those within one file are decoded without
        a shuffle; only partial sequences at file boundaries, read via checkpoints, are shuffled and concatenated.
        """
        if length < 1:
            raise ValueError("a sequence must hold at least one id")
        complete_df = self._map_files(
            partial(_read_complete_sequences, length), "sequence_id bigint, ids binary"
        )
        partial_df = self._map_files(
            partial(_read_partial_sequences, length),
            "sequence_id bigint, start bigint, ids binary",
        )
        concatenated_ids = expr("listagg(ids) WITHIN GROUP (ORDER BY start)").alias(
            "ids"
        )
        return complete_df.unionByName(
            partial_df.groupBy("sequence_id").agg(concatenated_ids)
        )

    def window(self, start: int, length: int) -> np.ndarray:
        """Return up to `length` token ids from global offset `start`, across document and file boundaries.

        Only the required blocks are read, eagerly on the driver, the way a data loader would read them.
        """
        end = start + length
        folder = storage.qualify_path(self.spark, self.folder)
        overlapping_df = self.files().filter(
            (col("start") < end) & (col("start") + col("n_tokens") > start)
        )
        chunks = [np.empty(0, np.uint32)]
        for (name,) in overlapping_df.orderBy("start").select("file").collect():
            with _open_input_file(folder, name) as source:
                file = TokenFile(source)
                chunks.append(file.ids(max(start, file.start), min(end, file.end)))
        return np.concatenate(chunks)

    def _map_files(
        self, read: Callable[[TokenFile], Iterator[Columns]], schema: str
    ) -> DataFrame:
        index_df = self.files()
        partitioned_df = index_df.repartitionByRange(max(1, index_df.count()), "start")
        return map_batches(
            partitioned_df,
            partial(_read_files, storage.qualify_path(self.spark, self.folder), read),
            schema,
        )


def _in_order(documents: DataFrame) -> DataFrame:
    """Sort by doc_id and text checksum. The range key includes the source partition id to avoid skew from duplicates."""
    tiebreakers = crc32("text").alias("checksum"), spark_partition_id().alias("origin")
    keyed_df = documents.select(col("doc_id").cast("bigint"), "text", *tiebreakers)
    partitioned_df = keyed_df.repartitionByRange("doc_id", "checksum", "origin")
    return partitioned_df.sortWithinPartitions("doc_id", "checksum").select(
        "doc_id", "text"
    )


def _tokenize(
    definition: bytes, end_id: int, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each document's token ids and its token offset within the partition."""
    encoder = encoder_for(definition)
    partition_id = TaskContext.get().partitionId()
    total_tokens = 0
    for batch in rebatch_by_text_size(batches, _TEXT_BYTES_AT_ONCE):
        ids, lengths = encoder.encode(batch["text"])
        terminated_ids = np.insert(ids.astype(id_type), np.cumsum(lengths), end_id)
        offsets = lengths_to_offsets(lengths + 1)
        yield {
            "doc_id": batch["doc_id"],
            "part": np.full(len(batch), partition_id),
            "offset": total_tokens + offsets[:-1],
            "n_tokens": lengths + 1,
            "ids": binary_array(terminated_ids, offsets * id_type.itemsize),
        }
        total_tokens += offsets[-1]


def _count_token_ids(
    tokenized_df: DataFrame, n_symbols: int, id_type: np.dtype
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(n_symbols, np.int64)
        for batch in batches:
            np.add.at(counts, to_utf8_buffers(batch["ids"])[0].view(id_type), 1)
        yield {"id": np.flatnonzero(counts), "count": counts[counts > 0]}

    totals = (
        map_batches(tokenized_df.select("ids"), count_partition, "id int, count bigint")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(n_symbols, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _with_start_offsets(tokenized_df: DataFrame) -> DataFrame:
    sizes = dict(tokenized_df.groupBy("part").sum("n_tokens").collect())
    partition_offsets = lengths_to_offsets(
        np.array(
            [sizes.get(part, 0) for part in range(max(sizes, default=0))], np.int64
        )
    )
    return tokenized_df.withColumn(
        "start",
        get(nested_literal(partition_offsets.tolist(), "array<bigint>"), "part")
        + col("offset"),
    )


def _split_batches_by_file(
    batches: Iterator[pa.RecordBatch], file_tokens: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (file start offset, rows). A new file starts after an offset gap or on crossing a multiple of `file_tokens`."""
    file_start = prev_start = prev_end = -1
    for batch in filter(len, batches):
        starts = batch["start"].to_numpy()
        ends = starts + batch["n_tokens"].to_numpy()
        is_contiguous = starts == np.append(prev_end, ends[:-1])
        is_file_start = ~is_contiguous | (
            starts // file_tokens != np.append(prev_start, starts[:-1]) // file_tokens
        )
        for first_row, length in zip(*find_runs(np.append(True, is_file_start[1:]))):
            file_start = (
                int(starts[first_row]) if is_file_start[first_row] else file_start
            )
            yield file_start, batch.slice(first_row, length)
        prev_start, prev_end = starts[-1], ends[-1]


def _write_files(
    folder: str,
    code: CanonicalCode,
    id_type: np.dtype,
    block_tokens: int,
    file_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    file_system, root = locate(folder)
    for start, file_batches in groupby(
        _split_batches_by_file(batches, file_tokens), itemgetter(0)
    ):
        # File names sort in corpus order, and the random suffix prevents collisions between task attempts.
        name = f"{start:020d}-{uuid4().hex[:12]}.tokens"
        with file_system.open_output_stream(f"{root}/{name}", compression=None) as sink:
            writer = TokenFileWriter(sink, code, start, block_tokens)
            for _, batch in file_batches:
                writer.write(
                    batch["doc_id"],
                    batch["n_tokens"].to_numpy(),
                    to_utf8_buffers(batch["ids"])[0].view(id_type),
                )
            records, size = writer.finish(), sink.tell()
        yield {
            "file": [name],
            "start": [start],
            "n_tokens": [records["n_tokens"].sum(dtype=np.int64)],
            "n_documents": [len(records)],
            "first_doc_id": _doc_ids(records[:1]),
            "last_doc_id": _doc_ids(records[-1:]),
            "file_bytes": [size],
        }


def _read_files(
    folder: str,
    read: Callable[[TokenFile], Iterator[Columns]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for name in (name for batch in batches for name in batch["file"].to_pylist()):
        with _open_input_file(folder, name) as source:
            yield from read(TokenFile(source))


def _read_document_batches(file: TokenFile) -> Iterator[Columns]:
    for doc_slice, ids in file.read_documents():
        n_tokens = file.documents["n_tokens"][doc_slice].astype(np.int64)
        yield {
            "doc_id": _doc_ids(file.documents[doc_slice]),
            "start": file.starts[doc_slice],
            "n_tokens": n_tokens,
            "ids": binary_array(ids, ids.itemsize * lengths_to_offsets(n_tokens)),
        }


def _complete_sequence_bounds(length: int, file: TokenFile) -> tuple[int, int]:
    """Return the start and end offsets of the range of sequences fully contained in the file."""
    lower = min(-(-file.start // length) * length, file.end)
    return lower, max(lower, file.end // length * length)


def _read_complete_sequences(length: int, file: TokenFile) -> Iterator[Columns]:
    (lower, upper), step = _complete_sequence_bounds(length, file), length * max(
        1, _IDS_AT_ONCE // length
    )
    for start in range(lower, upper, step):
        ids = file.ids(start, min(start + step, upper))
        offsets = np.arange(0, len(ids) + 1, length)
        yield {
            "sequence_id": (start + offsets[:-1]) // length,
            "ids": binary_array(ids, ids.itemsize * offsets),
        }


def _read_partial_sequences(length: int, file: TokenFile) -> Iterator[Columns]:
    lower, upper = _complete_sequence_bounds(length, file)
    for start, end in (file.start, lower), (upper, file.end):
        if start < end:
            yield {
                "sequence_id": [start // length],
                "start": [start],
                "ids": [file.ids(start, end).tobytes()],
            }


def _open_input_file(folder: str, name: str) -> pa.NativeFile:
    file_system, root = locate(folder)
    return file_system.open_input_file(f"{root}/{name}")


def _doc_ids(records: np.ndarray) -> pa.Array:
    return pa.array(records["doc_id"].copy(), mask=records["lacks_id"].copy())
