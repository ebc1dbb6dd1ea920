"""Gapless row numbering that avoids the single-partition shuffle of a global window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    greatest,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from tallyword.functions.columns import ColumnOrName, as_column, nested_literal
from tallyword.functions.draws import DEFAULT_SEED, KeyedRandom
from tallyword.sources.table import Table
from tallyword.sources.workspace import materialize

# monotonically_increasing_id() stores the partition id in its upper bits and the row's position in the lower 33.
_POSITION_BITS = 33


def number_rows(df: DataFrame, output_column: str, start: int = 1) -> DataFrame:
    """Add consecutive row numbers to `df` in its existing order.

    Each partition is numbered independently and offset by the row counts of the preceding partitions. The rows are
    materialized first, so that a task retry cannot invalidate those counts.
    """
    indexed_df = materialize(
        df.withColumn("_place", monotonically_increasing_id()), "numbering"
    )
    partition_id = shiftright("_place", _POSITION_BITS).cast("int")
    position = col("_place").bitwiseAND((1 << _POSITION_BITS) - 1)
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
            initial=start,
        )
    )
    return indexed_df.withColumn(
        output_column,
        get(nested_literal(offsets, "array<bigint>"), partition_id) + position,
    ).drop("_place")


def number_in_order(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_column: str
) -> DataFrame:
    """Number rows from 1 in the given sort order. Tied rows get consecutive numbers.

    The source partition id is added to the range partitioning key, so a heavily skewed key is still split across tasks.
    """
    partitioned_df = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *order_by, "_origin"
    )
    return number_rows(
        partitioned_df.drop("_origin").sortWithinPartitions(*order_by), output_column
    )


def number_at_random(
    df: DataFrame, keys: Sequence[str], output_column: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Number rows from 1 in a random order that depends only on the seed and their keys."""
    return number_in_order(
        df, [KeyedRandom(keys, seed).bits("position"), *keys], output_column
    )


def format_id(prefix: str, number: ColumnOrName, digits: int) -> Column:
    """Return `prefix` followed by `number`, zero-padded to `digits`. Longer numbers are never truncated."""
    text = as_column(number).cast("string")
    return concat(lit(prefix), lpad(text, greatest(length(text), lit(digits)), "0"))


def append_with_ids(
    table: Table, df: DataFrame, id_column: str, load_id: str | None = None
) -> None:
    """Append `df` with auto-increment ids above the current maximum. Rerunning a completed `load_id` is a no-op."""
    if load_id and table.holds(load_id):
        return
    max_id = table.read().agg(F.max(id_column)).first()[0] if table.exists() else None
    numbered_df = number_rows(df, id_column, start=(max_id or 0) + 1)
    table.append(numbered_df.select(id_column, *df.columns), load_id)
