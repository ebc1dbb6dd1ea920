"""Spark helpers shared by the operators: mapping over text batches and materializing intermediate results."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyword.functions.columns import ColumnOrName
from tallyword.llm.texts import rebatch_by_text_size
from tallyword.operators.partitioning import spread
from tallyword.session import ship_package, temporary_settings
from tallyword.sources.workspace import materialize

Columns = Mapping[str, np.ndarray | pa.Array | list]

# A corpus with fewer bytes per core than this is read by too few tasks, so it is repartitioned first.
_BYTES_PER_CORE = 4 << 20
_LARGE_GROUP_BYTES = 1 << 20


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in the shared workspace and read it back. Spark cleans up the upstream shuffle files."""
    with temporary_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, label)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition `df` only if its input files are too small to use every core."""
    return spread(df, _BYTES_PER_CORE)


def total_text_bytes(documents: DataFrame, row_overhead: int = 0) -> int:
    """Return the total UTF-8 size of all texts, plus `row_overhead` bytes per document."""
    return (
        documents.agg(
            F.sum(coalesce(octet_length("text"), lit(0)) + row_overhead)
        ).first()[0]
        or 0
    )


def release_memory() -> None:
    """Release unused memory held by the Arrow and C allocators to the OS.

    Python workers outlive their tasks and would otherwise retain memory that the JVM or another worker needs.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    output_schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields arrays keyed by column name, casting them to `output_schema`."""
    schema, to_record_batch = _make_batch_converter(df, output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(to_record_batch, func(batches))
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    output_schema: str,
) -> DataFrame:
    """Run `applyInArrow`, passing each group to `func` as a single batch. The caller must bound the group size."""
    schema, to_record_batch = _make_batch_converter(df, output_schema)

    def process_group(group: pa.Table) -> pa.Table:
        result = to_record_batch(func(pa.concat_batches(group.to_batches())))
        if group.nbytes >= _LARGE_GROUP_BYTES:
            release_memory()
        return pa.Table.from_batches([result])

    return df.groupBy(*group_keys).applyInArrow(process_group, schema)


def map_texts(
    documents: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    output_schema: str,
    keep: Sequence[ColumnOrName] = ("doc_id",),
    batch_bytes: int = 1 << 20,
    inputs: Sequence[ColumnOrName] = ("text",),
) -> DataFrame:
    """Return one row per document: the `keep` columns, then the `output_schema` columns `func` computes from `inputs`.

    `func` receives about `batch_bytes` of text per call. A computed column replaces a `keep` column of the same name.
    """
    new_fields = StructType.fromDDL(output_schema)
    passthrough_df = documents.select(*keep)
    passthrough_fields = [
        field
        for field in passthrough_df.schema
        if field.name.lower() not in new_fields.names
    ]

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_text_size(batches, batch_bytes):
            yield {
                **{field.name: batch[field.name] for field in passthrough_fields},
                **func(batch),
            }

    extra_cols = [
        column
        for column in inputs
        if not (isinstance(column, str) and column in passthrough_df.columns)
    ]
    return map_batches(
        ensure_parallelism(documents.select(*keep, *extra_cols)),
        process_partition,
        StructType([*passthrough_fields, *new_fields]),
    )


def _make_batch_converter(
    df: DataFrame, output_schema: str | StructType
) -> tuple[StructType, Callable[[Columns], pa.RecordBatch]]:
    ship_package(df.sparkSession)
    schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    arrow_schema = to_arrow_schema(schema)

    def to_record_batch(arrays: Columns) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array(arrays[field.name], field.type) for field in arrow_schema],
            schema=arrow_schema,
        )

    return schema, to_record_batch
