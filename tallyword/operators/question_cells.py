"""Approximate search that clusters queries into cells and searches the corpus rows nearest to each cell's centroid.

Out-of-distribution queries have their nearest neighbours scattered over most corpus cells. Similar queries share
neighbours, however, so a small candidate set covers a whole query cell. Each query is assigned to one cell. Each corpus
row is scored against all centroids and assigned to every cell whose similarity threshold it meets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyword.functions.draws import KeyedRandom
from tallyword.functions.vectors import (
    EMBEDDING_COLUMN,
    id_columns,
    unpack_unit_vectors,
)
from tallyword.operators.cell_tree import (
    HEADROOM,
    limit_duplicate_vectors,
    kept_matrix,
    kept_rows,
    split_cells,
    with_nearest_cells,
)
from tallyword.operators.cells import fit_centres, nearest_centres, iter_scoring_batches
from tallyword.operators.nearest import nearest_within_cells, pack_valid_vectors
from tallyword.operators.partitioning import run_concurrently
from tallyword.operators.sampling import sample_of_size
from tallyword.sources.workspace import materialize

_MAX_CELLS = 2_048
# Sample sizes: queries used to fit each centroid, and corpus rows used to calibrate the similarity thresholds.
_QUESTIONS_PER_CENTRE, _YARDSTICK_ROWS = 64, 8_192
_TIE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class QuestionCells:
    """An index of query centroids (`centres`), packed corpus `rows` and similarity thresholds (`bars`).

    `bars` holds each centroid's cosine similarities to a corpus sample, in descending order. At reach n, a cell's
    candidates are all rows at least as similar to its centroid as the n-th nearest sampled row.
    """

    centres: np.ndarray
    rows: DataFrame
    bars: np.ndarray

    @classmethod
    def of(
        cls,
        questions: DataFrame,
        count: int,
        corpus: DataFrame,
        width: int,
        k: int,
        folder: str | None = None,
    ) -> "QuestionCells":
        """Build cells for `count` materialized, packed queries. Persist centroids and rows in `folder`, if given."""
        spark = corpus.sparkSession

        def prepare_corpus() -> DataFrame:
            return limit_duplicate_vectors(
                materialize(pack_valid_vectors(corpus, width), "rows"), k, None
            )

        fit = partial(
            kept_matrix,
            spark,
            folder,
            "question-centres",
            partial(_fit_query_centres, questions, count, width),
        )
        centres, packed_corpus = run_concurrently(
            spark,
            [fit, partial(kept_rows, spark, folder, "packed-rows", prepare_corpus)],
        )
        sample = (
            sample_of_size(packed_corpus, id_columns(packed_corpus), _YARDSTICK_ROWS)
            .select(EMBEDDING_COLUMN)
            .toArrow()
        )
        thresholds = np.empty((len(centres), len(sample)), np.float32)
        offset = 0
        for _, vectors in iter_scoring_batches(sample.to_batches(), centres):
            thresholds[:, offset : offset + len(vectors)] = centres @ vectors.T
            offset += len(vectors)
        thresholds.sort()
        return cls(centres, packed_corpus, thresholds[:, ::-1])

    @property
    def full_reach(self) -> int:
        """The reach at which a cell's candidates cover roughly the whole corpus."""
        return self.bars.shape[1]

    def reach_for(
        self, query_sample: DataFrame, exact_hits: DataFrame, target_recall: float
    ) -> int | None:
        """Return the reach that achieves `target_recall` on the sample's `exact_hits`, or None if there are no hits."""
        hit_embeddings = self.rows.withColumnRenamed(EMBEDDING_COLUMN, "_found").join(
            exact_hits, id_columns(self.rows)
        )
        pairs = (
            hit_embeddings.join(query_sample, id_columns(query_sample))
            .select(EMBEDDING_COLUMN, "_found")
            .toArrow()
        )
        required_reaches = []
        for batch, query_vectors in iter_scoring_batches(
            pairs.to_batches(), self.centres
        ):
            cell_ids = nearest_centres(query_vectors, self.centres, 1)[:, 0]
            hit_vectors = unpack_unit_vectors(
                pa.table({EMBEDDING_COLUMN: batch["_found"]}), self.centres.shape[1]
            )
            cosines = np.einsum("ij,ij->i", hit_vectors, self.centres[cell_ids])
            required_reaches.extend(
                1
                + (self.bars[cell_ids] - _TIE_TOLERANCE > cosines[:, None]).sum(axis=1)
            )
        return (
            int(np.quantile(required_reaches, target_recall, method="higher"))
            if required_reaches
            else None
        )

    def search(
        self, questions: DataFrame, k: int, reach: int, block_values: int
    ) -> DataFrame:
        """Return each query's exact top `k` among its cell's candidates at the given `reach`."""
        schema = self.rows.withColumn("cells", lit(None).cast("array<int>")).schema
        candidates = self.rows.mapInArrow(
            partial(
                _assign_candidate_cells,
                self.centres,
                self.bars[:, reach - 1] - _TIE_TOLERANCE,
            ),
            schema,
        )
        assigned_queries = with_nearest_cells(questions, self.centres, 1)
        return nearest_within_cells(
            assigned_queries, candidates, k, self.centres.shape[1], block_values
        )


def _fit_query_centres(questions: DataFrame, count: int, width: int) -> np.ndarray:
    """Fit about sqrt(`count`) centroids by coarsely clustering a sample, then splitting the clusters in parallel."""
    num_cells = min(math.isqrt(count), _MAX_CELLS)
    keys = id_columns(questions)
    num_coarse_cells = math.isqrt(num_cells)
    coarse_sample = sample_of_size(
        questions, keys, _QUESTIONS_PER_CENTRE * num_coarse_cells, count, seed=0
    )
    coarse_centres = fit_centres(
        unpack_unit_vectors(coarse_sample.select(EMBEDDING_COLUMN).toArrow(), width),
        num_coarse_cells,
    )
    training_sample = questions.filter(
        KeyedRandom(keys).fraction("centres") * count
        < _QUESTIONS_PER_CENTRE * num_cells
    )
    assigned_df = with_nearest_cells(training_sample, coarse_centres, 1).withColumn(
        "cell", col("cells")[0]
    )
    counted_df = assigned_df.withColumn(
        "count", F.count("*").over(Window.partitionBy("cell"))
    )
    return unpack_unit_vectors(
        split_cells(counted_df, width, HEADROOM * _QUESTIONS_PER_CENTRE)
        .toArrow()
        .sort_by("part"),
        width,
    )


def _assign_candidate_cells(
    centres: np.ndarray, bars: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, vectors in iter_scoring_batches(batches, centres):
        row_indices, cell_ids = np.nonzero(vectors @ centres.T >= bars)
        offsets = np.searchsorted(row_indices, np.arange(len(vectors) + 1))
        yield batch.append_column(
            "cells",
            pa.ListArray.from_arrays(
                offsets.astype(np.int32), cell_ids.astype(np.int32)
            ),
        )
