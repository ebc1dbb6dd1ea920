"""Cogroup two vector tables by cell and compare them in tiles of bounded size."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyword.functions.vectors import id_columns
from tallyword.operators.joins import join_lookup
from tallyword.operators.partitioning import in_groups
from tallyword.sources.workspace import materialize

_TILE_KEYS = ["cell", "left_block", "right_block"]


def compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    left_block_size: int,
    right_block_size: int,
) -> DataFrame:
    """Apply `compare` to the left and right rows that share one of their `cells`. Both inputs are read twice.

    Within a cell, rows are hash-partitioned into blocks of up to roughly `left_block_size` and `right_block_size` rows.
    Each left/right pair of blocks forms a tile, so skewed cells are split across tasks without dropping any rows.
    """
    block_sizes = {"left_block": left_block_size, "right_block": right_block_size}

    def explode_cells(df: DataFrame) -> DataFrame:
        return df.withColumn("cell", explode(col("cells").cast("array<bigint>"))).drop(
            "cells"
        )

    def count_blocks(df: DataFrame, block_col: str) -> DataFrame:
        return (
            explode_cells(df)
            .groupBy("cell")
            .agg(ceil(count("*") / block_sizes[block_col]).alias(f"{block_col}s"))
        )

    grid = materialize(
        count_blocks(left, "left_block").join(
            count_blocks(right, "right_block"), "cell"
        ),
        "tiles",
    )

    def group_by_tile(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        cell_sizes = grid.withColumn(
            "count", col(f"{block_col}s") * block_sizes[block_col]
        )
        tiled_df = (
            join_lookup(explode_cells(df), grid, "cell", rows_per_key=cell_sizes)
            .withColumn(
                block_col, pmod(xxhash64(*id_columns(df)), col(f"{block_col}s"))
            )
            .withColumn(
                other_block_col,
                explode(sequence(lit(0), col(f"{other_block_col}s") - 1)),
            )
        )
        return in_groups(
            tiled_df.select(*df.drop("cells").columns, *_TILE_KEYS), *_TILE_KEYS
        )

    def compare_tile(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        return compare(
            left_block.drop_columns(_TILE_KEYS), right_block.drop_columns(_TILE_KEYS)
        )

    tiles = group_by_tile(left, "left_block", "right_block").cogroup(
        group_by_tile(right, "right_block", "left_block")
    )
    return tiles.applyInArrow(compare_tile, schema)
