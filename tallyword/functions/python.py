"""Wrappers that run small Python functions as vectorized Arrow UDFs."""

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallyword.session import ship_package

# Even a short text can produce a large result, so chunk sizing adds 1 KiB of overhead per text.
_BYTES_AT_ONCE = 2 << 20
_BYTES_PER_RESULT = 1 << 10


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on distinct, non-null strings in chunks of a few megabytes."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        distinct = encoded.dictionary
        chunk_ids = (
            np.cumsum(pc.add(pc.binary_length(distinct), _BYTES_PER_RESULT))
            // _BYTES_AT_ONCE
        )
        chunk_bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(distinct)]
        results = [
            func(distinct[start:end]).cast(arrow_type)
            for start, end in pairwise(chunk_bounds)
        ]
        return (
            pa.chunked_array(results, arrow_type).combine_chunks().take(encoded.indices)
        )

    return _make_arrow_udf(apply, return_type)


def batch_udf(
    func: Callable[..., Sequence], return_type: str, varying: int = 0
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` with a list of values followed by their shared parameters.

    The values come from the argument at position `varying` and are deduplicated. The remaining arguments are the
    parameters, usually constants. A row with any null argument returns null. Structs are represented as dicts.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_group(values: pa.Array, params: Sequence) -> pa.Array:
        distinct, indices = _dictionary_encode(values)
        if None in params or not distinct:
            return pa.nulls(len(values), arrow_type)
        results = pa.array(func(distinct, *params), arrow_type)
        if len(results) != len(distinct):
            raise ValueError(f"{len(distinct)} values gave {len(results)} results")
        return results.take(indices)

    def apply(*columns: pa.Array) -> pa.Array:
        values = columns[varying]
        param_columns = [*columns[:varying], *columns[varying + 1 :]]
        if len(values) and all(
            column[1:].equals(column[:-1]) for column in param_columns
        ):
            return apply_to_group(
                values, [column[0].as_py() for column in param_columns]
            )
        groups = {}
        for row_index, params in enumerate(
            zip(*(column.to_pylist() for column in param_columns))
        ):
            groups.setdefault(repr(params), (params, []))[1].append(row_index)
        results = [
            apply_to_group(values.take(row_indices), params)
            for params, row_indices in groups.values()
        ]
        order = np.argsort(
            [
                row_index
                for _, row_indices in groups.values()
                for row_index in row_indices
            ]
        )
        return pa.chunked_array(results, arrow_type).combine_chunks().take(order)

    return _make_arrow_udf(apply, return_type)


def _dictionary_encode(values: pa.Array) -> tuple[list, pa.Array]:
    """Return the distinct non-null values and each row's index into them.

    Arrow cannot hash nested values, so those are keyed by their `repr`.
    """
    if not pa.types.is_nested(values.type):
        encoded = values.dictionary_encode()
        return (
            encoded.dictionary.drop_null().to_numpy(zero_copy_only=False).tolist(),
            encoded.indices,
        )
    py_values = values.to_pylist()
    keys = [None if value is None else repr(value) for value in py_values]
    by_key, (distinct, indices) = dict(zip(keys, py_values)), _dictionary_encode(
        pa.array(keys, pa.large_string())
    )
    return [by_key[key] for key in distinct], indices


def _make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    ship_package(SparkSession.active())
    return arrow_udf(func, return_type)
