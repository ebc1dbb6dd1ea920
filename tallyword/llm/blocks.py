"""Shuffle large numbers of small records as compressed blocks.

A Spark row has an overhead of about 40 bytes and a microsecond, too much for a single n-gram or anchor. Each task
therefore packs its records for a bucket into a single row, serialized as Parquet.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyword.llm.arrays import changes, find_runs
from tallyword.llm.steps import Columns, map_batches, release_memory

Batches = Iterator[pa.RecordBatch]

_BLOCK_SCHEMA = "target int, block binary"
_BUFFER_BYTES = 16 << 20
_RECORDS_PER_ROW = 1 << 14
_BUCKETS_PER_TASK = 16


def shuffle_records(
    df: DataFrame,
    mapper: Callable[[Batches], Batches],
    buckets: int,
    reducer: Callable[[int, Batches], Iterator[Columns]],
    schema: str,
    fan_out: int = 2048,
) -> DataFrame:
    """Shuffle the records that `mapper` produces from `df` by their `bucket` column, which must be below `buckets`.

    `reducer` receives a bucket id and its records, a few megabytes at a time and in no guaranteed order. To keep
    blocks large, a task writes to at most `fan_out` targets; more buckets than that require a multi-hop shuffle.
    """
    num_hops = max(1, math.ceil(math.log(buckets, fan_out)))
    base = math.ceil(buckets ** (1 / num_hops))
    strides = [base**hop for hop in reversed(range(num_hops))]

    def map_and_pack(batches: Batches) -> Iterator[Columns]:
        return _pack_by_target(
            mapper(batches), strides[0], TaskContext.get().partitionId()
        )

    blocks = map_batches(df, map_and_pack, _BLOCK_SCHEMA)
    for stride in strides[1:]:
        blocks = _consume_by_target(
            blocks,
            buckets,
            lambda source_id, records, hop_stride=stride: _pack_by_target(
                records, hop_stride, source_id
            ),
            _BLOCK_SCHEMA,
        )
    return _consume_by_target(blocks, buckets, reducer, schema)


def serialize_blocks(records: pa.RecordBatch) -> list[bytes]:
    """Serialize records into small Parquet blocks that can be stored or passed downstream in a `block` column."""
    return [
        _serialize_block(records.slice(start, _RECORDS_PER_ROW))
        for start in range(0, len(records), _RECORDS_PER_ROW)
    ]


def from_blocks(batches: Batches) -> Batches:
    """Deserialize the records in the `block` column."""
    return _deserialize_blocks(block for batch in batches for block in batch["block"])


def _serialize_block(records: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.Table.from_batches([records]),
        sink,
        compression="zstd",
        use_dictionary=False,
        use_byte_stream_split=[
            field.name for field in records.schema if pa.types.is_integer(field.type)
        ],
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_blocks(blocks: Iterable[pa.BinaryScalar]) -> Batches:
    files = (pq.ParquetFile(pa.BufferReader(block.as_buffer())) for block in blocks)
    for records in _rebatch(
        batch for file in files for batch in file.read(use_threads=False).to_batches()
    ):
        release_memory()
        yield records
    release_memory()


def _rebatch(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Coalesce batches until they reach `_BUFFER_BYTES`, dropping empty ones."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        combined, buffer = pa.concat_batches(buffer), []
        yield combined


def _pack_by_target(records: Batches, stride: int, source_id: int) -> Iterator[Columns]:
    """Pack each group of `stride` adjacent buckets into a block. `source_id` selects which of them is the target."""
    for batch in _rebatch(records):
        targets = (
            batch["bucket"].to_numpy().astype(np.int64) // stride * stride
            + source_id % stride
        )
        sort_indices = np.argsort(
            targets.astype(np.min_scalar_type(targets.max())), kind="stable"
        )
        sorted_batch, targets = batch.take(sort_indices), targets[sort_indices]
        starts, lengths = find_runs(changes(targets))
        yield {
            "target": targets[starts],
            "block": [
                _serialize_block(sorted_batch.slice(*run))
                for run in zip(starts, lengths)
            ],
        }


def _consume_by_target(
    blocks: DataFrame,
    buckets: int,
    reducer: Callable[[int, Batches], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    def reduce_partition(batches: Batches) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["target"].to_pylist(), batch["block"])
        )
        for target, group in groupby(rows, itemgetter(0)):
            yield from reducer(target, _deserialize_blocks(block for _, block in group))

    shuffle_partitions = int(
        blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        min(buckets, shuffle_partitions), math.ceil(buckets / _BUCKETS_PER_TASK)
    )
    return map_batches(
        blocks.repartitionById(num_partitions, "target").sortWithinPartitions("target"),
        reduce_partition,
        schema,
    )
