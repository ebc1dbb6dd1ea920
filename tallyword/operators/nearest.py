"""Batch k-nearest-neighbour search by cosine similarity.

Both inputs have an `embedding` column, an array of floats; their other columns identify the row and must not share
names. A vector that lacks `width` finite values, or is all zeros, never matches. Results contain the query id columns,
hit_rank, the corpus id columns and similarity. They are ranked by similarity rounded to six decimal places, with ties
broken by the lower id.

Each task scores by matrix multiplication and emits only its top `k` per query, avoiding a cross join.
"""

from collections.abc import Callable, Iterator
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, explode
from pyspark.sql.types import StructType

from tallyword.functions.vectors import (
    EMBEDDING_COLUMN,
    id_columns,
    packed_schema,
    pack_embeddings,
    unit_vectors,
    unpack_unit_vectors,
)
from tallyword.operators.cell_tree import with_nearest_cells
from tallyword.operators.partitioning import run_concurrently
from tallyword.operators.ranking import top_per_group
from tallyword.operators.tiles import compare_in_tiles
from tallyword.session import ship_package
from tallyword.sources.task_files import SharedRows
from tallyword.sources.workspace import materialize

# A block of query rows and their unit vectors.
_QueryBlock = tuple[pa.Table | pa.RecordBatch, np.ndarray]

# Maximum number of vector values to broadcast, and the target size of each side of a tile: 32 MB.
BLOCK_VALUES = 1 << 23

_MAX_VALUES_PER_BATCH = 1 << 21


class ExclusionKeys(NamedTuple):
    """A query column and a corpus column. Pairs with equal, non-null values in them are excluded from the results."""

    questions: str
    corpus: str

    @staticmethod
    def group_numbers(
        corpus_keys: pa.ChunkedArray, query_keys: pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode both key columns as integers that are equal only for excluded pairs."""
        distinct_keys = pc.unique(corpus_keys).drop_null()
        corpus_codes, query_codes = (
            pc.index_in(keys, distinct_keys) for keys in (corpus_keys, query_keys)
        )
        return (
            corpus_codes.fill_null(-1).to_numpy(),
            query_codes.fill_null(-2).to_numpy(),
        )


def nearest(
    questions: DataFrame,
    corpus: DataFrame,
    k: int,
    width: int,
    block_values: int = BLOCK_VALUES,
    apart: ExclusionKeys | None = None,
) -> DataFrame:
    """Return the exact `k` nearest corpus rows for each query.

    The corpus is scanned once and never shuffled. Queries are broadcast if they fit in one block. Otherwise they are
    written to storage, and each task reads them block by block.
    """
    spark = corpus.sparkSession
    ship_package(spark)
    block_rows = max(1, block_values // width)
    first_block = questions.limit(block_rows + 1).toArrow()
    if first_block.num_rows <= block_rows:
        blocks = partial(
            _iter_broadcast_block, spark.sparkContext.broadcast(first_block), width
        )
    else:
        stored_queries = SharedRows.of(
            pack_valid_vectors(questions, width), "questions"
        )
        blocks = partial(_iter_stored_blocks, stored_queries, width, block_rows)
    search = partial(_search_batches, blocks, k, width, apart)
    return rank_candidates(
        corpus.mapInArrow(search, candidate_schema(questions, corpus)),
        questions,
        corpus,
        k,
    )


def nearest_within_cells(
    questions: DataFrame,
    corpus: DataFrame,
    k: int,
    width: int,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the exact `k` nearest corpus rows among those whose `cells` array contains the query's single cell id."""
    sides = _materialize_sides(
        pack_valid_vectors(questions, width), pack_valid_vectors(corpus, width)
    )
    return rank_candidates(
        _search_cells(*sides, k, width, block_values), questions, corpus, k
    )


def nearest_in_index(
    questions: DataFrame, corpus: DataFrame, centroids: np.ndarray, k: int, probes: int
) -> DataFrame:
    """Return the `k` nearest corpus rows among those whose `cell` is one of the `probes` cells nearest to the query.

    `centroids` must be unit vectors. Cells that no query probes are filtered out at the scan.
    """
    width = centroids.shape[1]
    assigned_queries = materialize(
        with_nearest_cells(questions, centroids, probes), "cells"
    )
    probed_cells = [
        cell
        for (cell,) in assigned_queries.select(explode("cells")).distinct().collect()
    ]
    probed_corpus = (
        corpus.filter(col("cell").isin(probed_cells))
        .withColumn("cells", array("cell"))
        .drop("cell")
    )
    packed_corpus = materialize(pack_valid_vectors(probed_corpus, width), "cells")
    return rank_candidates(
        _search_cells(assigned_queries, packed_corpus, k, width, BLOCK_VALUES),
        questions,
        probed_corpus,
        k,
    )


def pack_valid_vectors(df: DataFrame, width: int) -> DataFrame:
    """Drop invalid vectors and pack the rest. All search functions also accept packed input."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pack_embeddings(unit_vectors(batch, width)[0], width) for batch in batches
        )

    ship_package(df.sparkSession)
    return df.mapInArrow(pack_batches, packed_schema(df))


def as_candidates(
    query_ids: pa.Table | pa.RecordBatch, corpus_ids: pa.Table, similarity: np.ndarray
) -> pa.Table:
    """Build a candidate table from aligned query ids, corpus ids and cosine similarities. Runs inside a task."""
    return pa.table(
        [
            *query_ids.columns,
            *corpus_ids.columns,
            similarity,
            _to_millionths(similarity),
        ],
        [*query_ids.column_names, *corpus_ids.column_names, "similarity", "_rounded"],
    )


def rank_candidates(
    candidates: DataFrame, questions: DataFrame, corpus: DataFrame, k: int
) -> DataFrame:
    """Return the top `k` candidates for each query as ranked hits."""
    top_hits = top_per_group(
        candidates,
        id_columns(questions),
        [desc("_rounded"), *id_columns(corpus)],
        k,
        "hit_rank",
    )
    return top_hits.select(
        *id_columns(questions), "hit_rank", *id_columns(corpus), "similarity"
    )


def candidate_schema(questions: DataFrame, corpus: DataFrame) -> StructType:
    """Return the candidate schema: the id columns of both inputs, then the raw and rounded similarity."""
    id_fields = [
        side.schema[name] for side in (questions, corpus) for name in id_columns(side)
    ]
    return StructType(
        [*id_fields, *StructType.fromDDL("similarity double, _rounded double")]
    )


def _materialize_sides(*sides: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        sides[0].sparkSession, [partial(materialize, side, "cells") for side in sides]
    )


def _search_cells(
    questions: DataFrame, corpus: DataFrame, k: int, width: int, block_values: int
) -> DataFrame:
    def search_tile(query_rows: pa.Table, corpus_rows: pa.Table) -> pa.Table:
        block = _CorpusBlock(corpus_rows, unpack_unit_vectors(corpus_rows, width))
        batches = query_rows.to_batches(block.questions_at_once)
        return pa.concat_tables(
            [
                block.best_matches(batch, unpack_unit_vectors(batch, width), k)
                for batch in batches or [query_rows]
            ]
        )

    block_rows = max(1, block_values // width)
    return compare_in_tiles(
        questions,
        corpus,
        search_tile,
        candidate_schema(questions, corpus),
        block_rows,
        block_rows,
    )


def _iter_broadcast_block(questions: Broadcast, width: int) -> Iterator[_QueryBlock]:
    yield unit_vectors(questions.value, width)


def _iter_stored_blocks(
    questions: SharedRows, width: int, block_rows: int
) -> Iterator[_QueryBlock]:
    return (
        (block, unpack_unit_vectors(block, width))
        for block in questions.blocks(block_rows)
    )


def _search_batches(
    question_blocks: Callable[[], Iterator[_QueryBlock]],
    k: int,
    width: int,
    apart: ExclusionKeys | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block = _CorpusBlock(*unit_vectors(pa.table(batch), width))
        for query_rows, query_vectors in question_blocks():
            for start in range(0, len(query_vectors), block.questions_at_once):
                chunk = slice(start, start + block.questions_at_once)
                yield from block.best_matches(
                    query_rows[chunk], query_vectors[chunk], k, apart
                ).to_batches()


class _CorpusBlock:
    """A block of corpus rows and their unit vectors, sorted by id so that argmax breaks ties by the lower id."""

    def __init__(self, rows: pa.Table, vectors: np.ndarray):
        ids = rows.drop_columns(EMBEDDING_COLUMN)
        order = pc.sort_indices(ids, [(name, "ascending") for name in ids.column_names])
        self.ids = ids.take(order)
        self.vectors = vectors[order]
        self.questions_at_once = max(1, _MAX_VALUES_PER_BATCH // sum(vectors.shape))

    def best_matches(
        self,
        questions: pa.Table | pa.RecordBatch,
        query_vectors: np.ndarray,
        k: int,
        apart: ExclusionKeys | None = None,
    ) -> pa.Table:
        """Return this block's top `k` rows for each query, given the queries' unit vectors."""
        shortlist = slice(None) if apart else self._contenders(query_vectors, k)
        cosines = query_vectors @ self.vectors[shortlist].T
        scores = _to_millionths(cosines)
        if apart:
            corpus_codes, query_codes = ExclusionKeys.group_numbers(
                self.ids[apart.corpus], questions[apart.questions]
            )
            scores[query_codes[:, None] == corpus_codes] = -np.inf
        query_indices = np.arange(len(query_vectors))
        is_hit = np.zeros(scores.shape, bool)
        for _ in range(min(k, scores.shape[1])):
            best_indices = scores.argmax(axis=1)
            is_hit[query_indices, best_indices] |= (
                scores[query_indices, best_indices] > -np.inf
            )
            scores[query_indices, best_indices] = -np.inf
        hit_rows, hit_cols = np.unravel_index(np.flatnonzero(is_hit), is_hit.shape)
        query_ids = questions.drop_columns(EMBEDDING_COLUMN).take(hit_rows)
        return as_candidates(
            query_ids,
            self.ids.take(np.arange(len(self.ids))[shortlist][hit_cols]),
            cosines[hit_rows, hit_cols],
        )

    def _contenders(self, query_vectors: np.ndarray, k: int) -> np.ndarray | slice:
        """Shortlist rows that may be in any query's top `k`, using float32 scores with a margin for rounding error."""
        if len(self.vectors) <= k * len(query_vectors):
            return slice(None)
        approx_scores = query_vectors.astype(np.float32) @ self._rough.T
        query_indices = np.arange(len(query_vectors))
        is_candidate = np.zeros(len(self.vectors), bool)
        for _ in range(k):
            best_indices = approx_scores.argmax(axis=1)
            thresholds = approx_scores[query_indices, best_indices]
            is_candidate[best_indices], approx_scores[query_indices, best_indices] = (
                True,
                -np.inf,
            )
        tolerance = 2 * (query_vectors.shape[1] + 2) * np.finfo(np.float32).eps + 1e-6
        return (
            is_candidate
            | (approx_scores >= thresholds[:, None] - tolerance).any(axis=0)
            if k > 0
            else is_candidate
        )

    @cached_property
    def _rough(self) -> np.ndarray:
        return self.vectors.astype(np.float32)


def _to_millionths(cosines: np.ndarray) -> np.ndarray:
    scaled = cosines * 1e6 + 0.5
    return np.floor(scaled, out=scaled)
