"""Vector operations on array columns, and NumPy conversions for use inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_remove,
    array_size,
    coalesce,
    lit,
)
from pyspark.sql.types import StructType

from tallyword.functions.sql_expression import SqlExpression

EMBEDDING_COLUMN = "embedding"

_DOT_PRODUCT_SQL = "aggregate(zip_with({}, {}, (x, y) -> double(x) * y), 0D, (total, product) -> total + product)"

# Row-wise cosine similarity of two vectors; null if either is all zeros. A dimension mismatch fails the query.
cosine_similarity = SqlExpression(
    "a ARRAY<DOUBLE>, b ARRAY<DOUBLE>",
    f"""if(array_size(a) <> array_size(b), raise_error('vectors differ in width'),
        try_divide({_DOT_PRODUCT_SQL.format("a", "b")}, sqrt({_DOT_PRODUCT_SQL.format("a", "a")} * {_DOT_PRODUCT_SQL.format("b", "b")})))""",
)


def id_columns(vectors: DataFrame) -> list[str]:
    """Return the key columns of a vector table."""
    return [name for name in vectors.columns if name not in (EMBEDDING_COLUMN, "cells")]


def describe_embedding() -> list[Column]:
    """Return the columns `filled_slots` (non-zero count) and `top_slot` (index of the first maximum, or null)."""
    nonzero_count = array_size(array_remove(EMBEDDING_COLUMN, lit(0).cast("float")))
    argmax = array_position(EMBEDDING_COLUMN, array_max(EMBEDDING_COLUMN)) - 1
    return [
        coalesce(nonzero_count, lit(0)).alias("filled_slots"),
        argmax.cast("int").alias("top_slot"),
    ]


def unit_vectors(
    batch: pa.Table | pa.RecordBatch, width: int
) -> tuple[pa.Table | pa.RecordBatch, np.ndarray]:
    """Return the rows with a finite, non-zero embedding of dimension `width`, and their L2-normalized embeddings."""
    if pa.types.is_binary(batch[EMBEDDING_COLUMN].type):
        return batch, unpack_unit_vectors(batch, width)
    batch = _filter_rows(
        batch,
        pc.fill_null(
            pc.equal(pc.list_value_length(batch[EMBEDDING_COLUMN]), width), False
        ),
    )
    matrix = (
        pc.list_flatten(batch[EMBEDDING_COLUMN])
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(-1, width)
    )
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    is_valid = np.isfinite(norms) & (norms > 0)
    if not is_valid.all():
        matrix, norms = matrix[is_valid], norms[is_valid]
    matrix /= norms[:, None]
    return _filter_rows(batch, pa.array(is_valid)), matrix


def pack_vectors(matrix: np.ndarray) -> pa.Array:
    """Serialize each row as float32 bytes, which Spark stores and shuffles many times faster than an array.

    A row uses a sparse encoding when that is smaller: a bitmask with one bit per value, then the non-zero values.
    """
    words = np.ascontiguousarray(matrix, np.float32).view(np.uint32)
    width = matrix.shape[1]
    is_nonzero = words != 0
    bitmasks = np.packbits(np.pad(is_nonzero, [(0, 0), (0, -width % 32)]), axis=1).view(
        np.uint32
    )
    is_sparse = bitmasks.shape[1] + is_nonzero.sum(axis=1, keepdims=True) < width
    is_stored = np.hstack(
        [np.broadcast_to(is_sparse, bitmasks.shape), is_nonzero | ~is_sparse]
    )
    offsets = 4 * np.concatenate([[0], is_stored.sum(axis=1).cumsum()])
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.hstack([bitmasks, words])[is_stored]),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(matrix), buffers).cast(
        pa.binary()
    )


def pack_embeddings(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Pack the embedding column without normalizing it. All embeddings must already be valid."""
    if pa.types.is_binary(batch[EMBEDDING_COLUMN].type):
        return batch
    matrix = batch[EMBEDDING_COLUMN].flatten().to_numpy().reshape(-1, width)
    return batch.set_column(
        batch.column_names.index(EMBEDDING_COLUMN),
        EMBEDDING_COLUMN,
        pack_vectors(matrix),
    )


def packed_schema(vectors: DataFrame) -> StructType:
    """Return the schema of a vector table after its embeddings are packed."""
    return vectors.withColumn(EMBEDDING_COLUMN, lit(None).cast("binary")).schema


def unpack_unit_vectors(batch: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    """Deserialize packed embeddings into a matrix of unit vectors."""
    words = np.frombuffer(
        b"".join(batch[EMBEDDING_COLUMN].to_numpy(zero_copy_only=False)), np.uint32
    )
    if len(words) < len(batch) * width:
        words = _to_dense(
            words, np.asarray(pc.binary_length(batch[EMBEDDING_COLUMN])) // 4, width
        )
    return l2_normalize(words.view(np.float32).reshape(-1, width))


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Divide each row by its L2 norm, leaving all-zero rows unchanged."""
    matrix = matrix.astype(np.float64)
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    matrix /= np.where(norms > 0, norms, 1)[:, None]
    return matrix


def to_list_array(
    matrix: np.ndarray, is_valid: np.ndarray | None = None
) -> pa.ListArray:
    """Convert a matrix to an Arrow list array. With `is_valid`, rows fill its true positions and the rest are null."""
    is_valid = np.ones(len(matrix), bool) if is_valid is None else is_valid
    offsets = np.concatenate([[0], np.cumsum(is_valid * matrix.shape[1])])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), matrix.ravel(), mask=pa.array(~is_valid)
    )


def _to_dense(words: np.ndarray, row_lengths: np.ndarray, width: int) -> np.ndarray:
    """Expand packed rows to a flat dense array. `row_lengths` gives each packed row's size in 32-bit words."""
    is_sparse = row_lengths < width
    bitmask_indices = (row_lengths.cumsum() - row_lengths)[is_sparse, None] + np.arange(
        (width + 31) // 32
    )
    is_stored = np.ones((len(row_lengths), width), bool)
    is_stored[is_sparse] = np.unpackbits(
        words[bitmask_indices].view(np.uint8), axis=1, count=width
    ).view(bool)
    dense = np.zeros(is_stored.size, np.uint32)
    dense[np.flatnonzero(is_stored)] = np.delete(words, bitmask_indices.ravel())
    return dense


def _filter_rows(
    batch: pa.Table | pa.RecordBatch, mask: pa.Array
) -> pa.Table | pa.RecordBatch:
    return batch if pc.all(mask).as_py() else batch.filter(mask)
