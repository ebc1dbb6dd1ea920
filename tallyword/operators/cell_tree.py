"""Hierarchical k-means index that assigns vectors to cells and recursively splits oversized cells.

Only the top-level centroids are sent to every task. Lower-level centroids grow in number with the data, so they stay
in a DataFrame. Routed vectors are packed and have a `cells` column with the IDs of their assigned cells.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct, xxhash64
from pyspark.sql.types import ArrayType, LongType

from tallyword.functions.draws import KeyedRandom
from tallyword.functions.vectors import (
    EMBEDDING_COLUMN,
    id_columns,
    pack_vectors,
    packed_schema,
    pack_embeddings,
    to_list_array,
    unpack_unit_vectors,
)
from tallyword.operators.cells import (
    SAMPLE_ROWS,
    centre_table,
    fit_centres,
    nearest_centres,
    iter_scoring_batches,
)
from tallyword.operators.joins import join_lookup
from tallyword.operators.ranking import top_per_group
from tallyword.operators.tiles import compare_in_tiles
from tallyword.session import ship_package
from tallyword.sources.table import Table
from tallyword.sources.workspace import materialize

# Maximum number of top-level cells, and of child cells per split.
FAN_OUT = 256

# Child cell sizes are skewed, so the minimum number of children needed is multiplied by this factor.
HEADROOM = 4
# Cells that are still oversized after this many splits are searched exhaustively, in tiles.
_MAX_SPLITS = 5


@dataclass(frozen=True)
class CellTree:
    """A corpus partitioned into cells. `centres` holds the top-level centroids and `placed` all rows assigned to them.
    For each level, `members` holds the rows in leaf cells and `parts` the child centroids leading to the next level.
    """

    centres: np.ndarray
    placed: DataFrame
    members: list[DataFrame]
    parts: list[DataFrame]
    block_rows: int

    @classmethod
    def of(
        cls,
        corpus: DataFrame,
        centres: np.ndarray,
        max_copies: int,
        cell_rows: int,
        block_rows: int,
        folder: str | None = None,
        group_col: str | None = None,
    ) -> "CellTree":
        """Build the tree by splitting cells with more than `cell_rows` rows.

        Split cells retain the first `max_copies` of each duplicate vector, plus enough extra that this many remain
        after excluding any one value of `group_col`. If `folder` is set, each step is checkpointed there and reused.
        """
        checkpoint = partial(kept_rows, corpus.sparkSession, folder)
        width = centres.shape[1]
        assigned = checkpoint(
            "level-0", partial(with_nearest_cells, corpus, centres, 1)
        )
        tree = cls(centres, assigned, [], [], block_rows)
        for level in range(1, _MAX_SPLITS + 1):
            members = assigned.withColumn("cell", col("cells")[0])
            oversized = materialize(
                members.groupBy("cell").count().filter(col("count") > cell_rows),
                "crowded-cells",
            )
            if oversized.isEmpty():
                break
            with_counts = join_lookup(
                members, oversized, "cell", "left", rows_per_key=oversized
            )
            to_split = with_counts.filter(isnotnull("count"))
            tree.members.append(
                with_counts.filter(isnull("count")).select(assigned.columns)
            )
            tree.parts.append(
                checkpoint(
                    f"parts-{level}", partial(split_cells, to_split, width, cell_rows)
                )
            )
            to_route = to_split.select(assigned.columns)
            if level == 1:
                to_route = limit_duplicate_vectors(to_route, max_copies, group_col)
            assigned = checkpoint(
                f"level-{level}",
                partial(descend, to_route, tree.parts[-1], 1, width, block_rows),
            )
        tree.members.append(assigned)
        return tree

    def route(self, queries: DataFrame, num_probes: int) -> list[DataFrame]:
        """Route queries to their nearest cells and return one DataFrame per level."""
        by_level = [
            materialize(with_nearest_cells(queries, self.centres, num_probes), "cells")
        ]
        for parts in self.parts:
            routed = descend(
                by_level[-1],
                parts,
                _probes_per_split(num_probes),
                self.centres.shape[1],
                self.block_rows,
            )
            by_level.append(materialize(routed, "cells"))
        return by_level


def fit_top_level_centres(sample: np.ndarray, rows: int) -> np.ndarray:
    """Fit the top-level centroids for a corpus of size `rows` from a shuffled sample of its unit vectors."""
    return (
        fit_centres(sample, min(math.isqrt(rows), FAN_OUT)) if len(sample) else sample
    )


def kept_rows(
    spark: SparkSession, folder: str | None, name: str, rows: Callable[[], DataFrame]
) -> DataFrame:
    """Read checkpoint `name` from the index `folder` if it exists; otherwise compute and persist `rows()`."""
    if not folder:
        return materialize(rows(), name)
    table = Table(spark, f"{folder}/{name}")
    return table.read() if table.exists() else table.replace(rows())


def kept_matrix(
    spark: SparkSession, folder: str | None, name: str, matrix: Callable[[], np.ndarray]
) -> np.ndarray:
    """Load or compute a small matrix, checkpointing it with `kept_rows` if `folder` is set."""
    if not folder:
        return matrix()
    stored = kept_rows(spark, folder, name, lambda: centre_table(spark, matrix()))
    return np.array([row for _, row in sorted(stored.collect())])


def with_nearest_cells(
    vectors: DataFrame, centres: np.ndarray, count: int
) -> DataFrame:
    """Route each valid vector to its `count` nearest centroids."""
    ship_package(vectors.sparkSession)
    schema = packed_schema(vectors).add("cells", ArrayType(LongType()))
    return vectors.mapInArrow(partial(_route_to_cells, centres, count), schema)


def split_cells(members: DataFrame, width: int, cell_rows: int) -> DataFrame:
    """Fit child centroids for each cell. Each cell is fitted in a single task on a sample of bounded size.

    `members` holds routed vectors with their `cell` and its row `count`. Each centroid is returned as a vector routed
    to its parent cell, with its own cell ID in `part`.
    """
    random_value = KeyedRandom(id_columns(members)).fraction("sample")
    sample = members.filter(random_value * col("count") < SAMPLE_ROWS).select(
        "cell", "count", random_value.alias("draw"), EMBEDDING_COLUMN
    )

    def fit_children(rows: pa.Table) -> pa.Table:
        cell = rows["cell"][0].as_py()
        cell_size = rows["count"][0].as_py()
        num_children = min(FAN_OUT, math.ceil(HEADROOM * cell_size / cell_rows))
        centres = fit_centres(
            unpack_unit_vectors(rows.sort_by("draw"), width), num_children
        )
        child_ids = cell * FAN_OUT + np.arange(len(centres))
        return pa.table(
            {
                "part": child_ids,
                EMBEDDING_COLUMN: pack_vectors(centres),
                "cells": [[cell]] * len(centres),
            }
        )

    return sample.groupBy("cell").applyInArrow(
        fit_children, f"part bigint, {EMBEDDING_COLUMN} binary, cells array<bigint>"
    )


def descend(
    routed: DataFrame, parts: DataFrame, count: int, width: int, block_rows: int
) -> DataFrame:
    """Route vectors to their `count` nearest child cells, with one row per vector and parent cell found in `parts`."""

    def route_to_children(rows: pa.Table, centres: pa.Table) -> pa.Table:
        centres = centres.sort_by("part")
        nearest = nearest_centres(
            unpack_unit_vectors(rows, width), unpack_unit_vectors(centres, width), count
        )
        return rows.append_column(
            "cells", to_list_array(centres["part"].to_numpy()[nearest])
        )

    # All child centroids of a cell must fit in one block.
    return compare_in_tiles(
        routed, parts, route_to_children, routed.schema, block_rows, FAN_OUT
    )


def _probes_per_split(num_probes: int) -> int:
    """Return a reduced probe count for split cells, since probes multiply at each level."""
    return math.ceil(0.75 * num_probes)


def limit_duplicate_vectors(
    routed: DataFrame, max_copies: int, group_col: str | None
) -> DataFrame:
    """Cap the number of rows with identical vectors, finding duplicates from hashes and IDs only.

    Clustering cannot separate identical vectors, but ties go to the lowest ID, so only the first few can be results.
    """
    id_cols = id_columns(routed)
    hashed = routed.withColumn("_digest", xxhash64(EMBEDDING_COLUMN))
    keys = hashed.select("_digest", *id_cols)
    if group_col:
        keys = top_per_group(keys, ["_digest", group_col], id_cols, max_copies, "_copy")
        max_copies = 2 * max_copies
    ranked = top_per_group(keys, ["_digest"], id_cols, max_copies, "_copy")
    cutoffs = ranked.filter(col("_copy") == max_copies).select(
        "_digest", struct(*id_cols).alias("_last")
    )
    with_cutoffs = join_lookup(
        hashed, materialize(cutoffs, "last-copies"), "_digest", "left"
    )
    return with_cutoffs.filter(
        isnull("_last") | (struct(*id_cols) <= col("_last"))
    ).select(routed.columns)


def _route_to_cells(
    centres: np.ndarray, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, matrix in iter_scoring_batches(batches, centres):
        nearest = to_list_array(nearest_centres(matrix, centres, count))
        yield pack_embeddings(rows, centres.shape[1]).append_column("cells", nearest)
