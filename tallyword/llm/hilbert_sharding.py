"""Shard a table by Hilbert curve clustering on multiple columns.

Rows that are close on the curve are close in every clustering column. Each file therefore covers a narrow range of
each column, which enables data skipping via Parquet statistics for filters on any of them. Runs entirely in Spark SQL.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    shiftright,
    spark_partition_id,
    struct,
)

from tallyword.functions.columns import ColumnOrName, as_column, nested_literal
from tallyword.llm.steps import stored
from tallyword.operators.joins import join_lookup
from tallyword.operators.numbering import number_in_order


def shard_by_hilbert_curve(
    df: DataFrame,
    dimensions: Sequence[ColumnOrName],
    n_shards: int,
    tiebreakers: Sequence[ColumnOrName] = ("doc_id",),
    bits: int = 10,
) -> DataFrame:
    """Add curve_index, shard and slot (0-based position in the shard) to `df`, replacing columns with those names.

    Each dimension can be any orderable type and is quantized by exact rank into 2^`bits` cells, with nulls in the
    first. Shards are contiguous ranges of the curve whose row counts differ by at most one, so small inputs leave some
    empty. Rows in the same cell are ordered by `tiebreakers` and may be split across shards; duplicate rows get
    consecutive positions. `df` is evaluated more than once, so materialize it first if it is expensive to compute.
    """
    if n_shards < 1 or bits < 1 or not 0 < len(dimensions) * bits <= 62:
        raise ValueError(
            "there must be a shard, and from 1 to 62 bits in all dimensions together"
        )
    axes = [f"axis{i}" for i in range(len(dimensions))]
    tie_cols = [f"tie{i}" for i in range(len(tiebreakers))]
    key_cols = (
        as_column(column).alias(name)
        for column, name in zip([*dimensions, *tiebreakers], [*axes, *tie_cols])
    )
    quantized = keyed = df.select(struct("*").alias("own"), *key_cols)
    n_rows = max(1, keyed.count())
    for axis in axes:
        quantized = join_lookup(
            quantized, _quantile_cells(keyed.select(axis), n_rows, bits), axis, "left"
        )
        quantized = quantized.withColumn(axis, coalesce("cell", lit(0))).drop("cell")

    indexed = with_hilbert_index(quantized, axes, bits, "index").select(
        "own", "index", *tie_cols
    )
    ranked = number_in_order(indexed, ["index", *tie_cols], "rank")
    shard = f"(rank - 1) * {n_shards} DIV {n_rows}"
    first_rank = f"(({shard}) * {n_rows} + {n_shards - 1}) DIV {n_shards} + 1"
    new_cols = {
        "curve_index": "index",
        "shard": f"int({shard})",
        "slot": f"rank - ({first_rank})",
    }
    input_cols = (
        ranked["own"][name].alias(name)
        for name in df.columns
        if name.lower() not in new_cols
    )
    return ranked.select(
        *input_cols, *(F.expr(expr).alias(name) for name, expr in new_cols.items())
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write Parquet to the new `folder`, partitioned by shard and in curve order. Large shards span multiple files."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)


def shard_ranges(sharded: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return per-shard statistics for data skipping: n_rows and the min and max of each column."""
    bounds = (
        struct(F.min(name).alias("min"), F.max(name).alias("max")).alias(name)
        for name in columns
    )
    return sharded.groupBy("shard").agg(count("*").alias("n_rows"), *bounds)


def with_hilbert_index(
    df: DataFrame, axes: Sequence[str], bits: int, output_col: str
) -> DataFrame:
    """Replace the `axes` columns (`bits`-bit integer coordinates) with their Hilbert index (Skilling, 2004)."""
    first_axis = axes[0]
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            # If this bit is set, invert the low bits of the first axis; otherwise swap the low bits of the two axes.
            is_set = f"({axis} & {1 << bit}) != 0"
            swap_mask = f"(({first_axis} ^ {axis}) & {low_mask})"
            updates = {axis: f"{axis} ^ if({is_set}, 0, {swap_mask})"}
            updates[first_axis] = (
                f"{first_axis} ^ if({is_set}, {low_mask}, {swap_mask})"
            )
            df = df.withColumns(
                {column: F.expr(expr) for column, expr in updates.items()}
            )

    interleaved = (
        F.expr(f"shiftleft(bigint(getbit({axis}, {bit})), {bit * len(axes) + offset})")
        for bit in range(bits)
        for offset, axis in enumerate(reversed(axes))
    )
    df = df.withColumn(output_col, reduce(Column.bitwiseOR, interleaved)).drop(*axes)
    # The interleaved bits are the Gray code of the index, so decode them with a prefix XOR.
    for step in range((len(axes) * bits - 1).bit_length()):
        df = df.withColumn(
            output_col, col(output_col).bitwiseXOR(shiftright(output_col, 1 << step))
        )
    return df


def _quantile_cells(df: DataFrame, n_rows: int, bits: int) -> DataFrame:
    """Map each distinct value of a column to its quantile cell, based on the number of rows with a lower value.

    Value counts are range-partitioned. Each partition computes a running sum, offset by the total of earlier ones.
    """
    [axis] = df.columns
    value_counts = df.groupBy(axis).count().repartitionByRange(axis)
    partitioned = stored(
        value_counts.withColumn("part", spark_partition_id()), "value-counts"
    )
    sizes = dict(partitioned.groupBy("part").sum("count").collect())
    offsets = list(
        accumulate(
            (sizes.get(part, 0) for part in range(max(sizes, default=0))), initial=0
        )
    )
    local_rank = F.sum("count").over(Window.partitionBy("part").orderBy(axis)) - col(
        "count"
    )
    ranked = partitioned.withColumn(
        "lower", get(nested_literal(offsets, "array<bigint>"), "part") + local_rank
    )
    return stored(
        ranked.selectExpr(
            axis, f"CAST(lower AS decimal(20)) * {1 << bits} DIV {n_rows} AS cell"
        ),
        "cells",
    )
