"""Cluster vectors into cells by cosine similarity using spherical k-means (Dhillon and Modha, 2001).

A vector DataFrame has an `embedding` column; its other columns identify the row. Results are independent of row
order and partitioning because initial centroids are chosen by hash and vectors are summed as fixed-point integers.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, posexplode
from pyspark.sql.types import StructType

from tallyword.functions.draws import DEFAULT_SEED
from tallyword.functions.vectors import (
    EMBEDDING_COLUMN,
    id_columns,
    to_list_array,
    l2_normalize,
    unit_vectors,
)
from tallyword.operators.sampling import sample_of_size
from tallyword.session import ship_package

# All centroids are sent to every task, so their count times their dimension is capped: 2^24 values take 128 MB.
MAX_CENTRE_VALUES = 1 << 24
# Sample size used to fit the initial centroids.
SAMPLE_ROWS = 4_096

_SEED_PASSES = 20
_FIXED_POINT_SCALE = 1 << 24
_MAX_VALUES_PER_BATCH = 1 << 20


def seed_centres(
    vectors: DataFrame,
    width: int,
    num_cells: int,
    seed: int = DEFAULT_SEED,
    row_count: int | None = None,
) -> np.ndarray:
    """Fit up to `num_cells` unit centroids to a fixed-size sample.

    Pass `row_count`, the number of vectors of dimension `width`, if it is already known.
    """
    if num_cells * width > MAX_CENTRE_VALUES:
        raise ValueError(
            f"{num_cells} centres of width {width} are too many to send to every task"
        )
    valid_vectors = vectors.filter(array_size(EMBEDDING_COLUMN) == width)
    sample_df = sample_of_size(
        valid_vectors, id_columns(vectors), max(SAMPLE_ROWS, num_cells), row_count, seed
    )
    _, sample = unit_vectors(sample_df.select(EMBEDDING_COLUMN).toArrow(), width)
    return fit_centres(sample, num_cells) if len(sample) else sample


def fit_centres(sample: np.ndarray, num_cells: int) -> np.ndarray:
    """Fit up to `num_cells` unit centroids to a shuffled sample of unit vectors, dropping empty cells."""
    unique_vectors = {vector.tobytes(): vector for vector in sample}
    centres = np.array(list(unique_vectors.values())[:num_cells])
    assignments = _assign_cells(sample, centres)
    for _ in range(_SEED_PASSES):
        centres = l2_normalize(_sum_by_cell(sample, assignments)[1])
        assignments, previous_assignments = _assign_cells(sample, centres), assignments
        if np.array_equal(assignments, previous_assignments):
            break
    return centres[np.unique(assignments)]


def refine_cells(
    vectors: DataFrame,
    initial_centres: np.ndarray,
    min_stable_fraction: float = 0.99,
    tolerance: float = 0.001,
) -> tuple[DataFrame, np.ndarray]:
    """Run k-means over all vectors, one scan per iteration, and return the assigned vectors and the centroids.

    A centroid is the mean of its cell's unit vectors, and `similarity` is a vector's cosine similarity to it. Iteration
    stops once, for `min_stable_fraction` of the vectors, no other centroid is closer by more than `tolerance`. Until
    then each iteration raises the mean similarity by at least a fixed amount, so convergence is guaranteed.
    """
    assignment_centres = initial_centres
    centres, _ = _scan(vectors, assignment_centres, assignment_centres, tolerance)
    while True:
        next_centres, reassigned_fraction = _scan(
            vectors, assignment_centres, l2_normalize(centres), tolerance
        )
        if reassigned_fraction <= 1 - min_stable_fraction:
            assign_batches = partial(_place, assignment_centres, l2_normalize(centres))
            return (
                vectors.mapInArrow(
                    assign_batches,
                    _extend_schema(vectors, "cell int, similarity double"),
                ),
                centres,
            )
        assignment_centres = l2_normalize(centres)
        centres = next_centres


def nearest_centres(matrix: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of up to `count` nearest centroids for each unit vector."""
    count = min(count, len(centres))
    if count == 1:
        return _assign_cells(matrix, centres)[:, None]
    return np.argpartition(_scores(matrix, centres), -count, axis=1)[:, -count:]


def iter_scoring_batches(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield valid rows and their unit vectors in batches small enough to score against all centroids."""
    batch_size = max(1, _MAX_VALUES_PER_BATCH // sum(centres.shape))
    for batch in batches:
        for start in range(0, batch.num_rows, batch_size):
            rows, matrix = unit_vectors(
                batch.slice(start, batch_size), centres.shape[1]
            )
            if len(matrix):
                yield rows, matrix


def centre_table(spark: SparkSession, centres: np.ndarray) -> DataFrame:
    """Return a DataFrame with one (`cell`, `centre`) row per centroid."""
    cell_ids = np.arange(len(centres), dtype=np.int32)
    return spark.createDataFrame(
        pa.table({"cell": cell_ids, "centre": to_list_array(centres)})
    ).coalesce(1)


def _scan(
    vectors: DataFrame, earlier: np.ndarray, current: np.ndarray, tolerance: float
) -> tuple[np.ndarray, float]:
    """Return the cell means under the `current` centroids and the fraction of vectors reassigned since `earlier`."""
    ship_package(vectors.sparkSession)
    partial_totals = vectors.select(EMBEDDING_COLUMN).mapInArrow(
        partial(_compute_cell_stats, earlier, current, tolerance),
        "cell bigint, members bigint, unsettled bigint, total array<bigint>",
    )
    totals = (
        partial_totals.select(
            "cell",
            "members",
            "unsettled",
            posexplode("total").alias("position", "value"),
        )
        .groupBy("cell", "position")
        .agg(*(F.sum(name).alias(name) for name in ("members", "unsettled", "value")))
        .toArrow()
    )
    cell_ids, positions, member_counts, reassigned_counts, sums = (
        column.to_numpy() for column in totals.columns
    )
    means = np.zeros_like(current)
    means[cell_ids, positions] = sums / member_counts / _FIXED_POINT_SCALE
    return means, reassigned_counts.sum() / max(member_counts.sum(), 1)


def _compute_cell_stats(
    earlier: np.ndarray,
    current: np.ndarray,
    tolerance: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(current.shape, np.int64)
    member_counts, reassigned_counts = np.zeros((2, len(current)), np.int64)
    for _, matrix in iter_scoring_batches(batches, current):
        assignments = _assign_cells(matrix, current)
        gain = np.einsum(
            "ij,ij->i",
            matrix,
            current[assignments] - current[_assign_cells(matrix, earlier)],
        )
        cell_ids, sums = _sum_by_cell(
            np.rint(matrix * _FIXED_POINT_SCALE).astype(np.int64), assignments
        )
        totals[cell_ids] += sums
        member_counts += np.bincount(assignments, minlength=len(current))
        reassigned_counts += np.bincount(
            assignments[gain > tolerance], minlength=len(current)
        )
    nonempty = np.flatnonzero(member_counts)
    yield pa.record_batch(
        {
            "cell": nonempty,
            "members": member_counts[nonempty],
            "unsettled": reassigned_counts[nonempty],
            "total": to_list_array(totals[nonempty]),
        }
    )


def _place(
    dividing: np.ndarray, centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, matrix in iter_scoring_batches(batches, centres):
        assignments = _assign_cells(matrix, dividing)
        similarity = np.einsum("ij,ij->i", matrix, centres[assignments])
        yield rows.append_column(
            "cell", pa.array(assignments, pa.int32())
        ).append_column("similarity", pa.array(similarity))


def _scores(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return dot products, rounded because floating-point error can vary with a vector's position in the batch."""
    return np.round(matrix @ centres.T, 9)


def _assign_cells(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return _scores(matrix, centres).argmax(axis=1)


def _sum_by_cell(
    matrix: np.ndarray, assignments: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs of the non-empty cells and the sum of the vectors in each."""
    order = np.argsort(assignments, kind="stable")
    cell_ids, starts = np.unique(assignments[order], return_index=True)
    return cell_ids, np.array(
        [matrix[indices].sum(axis=0) for indices in np.split(order, starts[1:])]
    )


def _extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])
