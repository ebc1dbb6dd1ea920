"""Approximate nearest neighbour search using product quantization (PQ), with exact reranking.

A PQ code is up to 32 times smaller than its vector, so all children of a cell fit in one tile with their queries.
Each query is shuffled to that tile once, however many of the child cells it probes. Full vectors are fetched only
for shortlisted candidates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_size, col, collect_list, expr, lit, pmod

from tallyword.functions.draws import KeyedRandom
from tallyword.functions.vectors import (
    EMBEDDING_COLUMN,
    id_columns,
    unit_vectors,
    unpack_unit_vectors,
)
from tallyword.operators.cell_tree import (
    FAN_OUT,
    CellTree,
    kept_matrix,
    kept_rows,
    fit_top_level_centres,
)
from tallyword.operators.cells import SAMPLE_ROWS
from tallyword.operators.joins import join_lookup, union_all
from tallyword.operators.nearest import (
    ExclusionKeys,
    as_candidates,
    candidate_schema,
    rank_candidates,
)
from tallyword.operators.partitioning import in_groups, run_concurrently
from tallyword.operators.product_codes import ProductQuantizer, subvector_width
from tallyword.operators.ranking import top_per_group
from tallyword.operators.sampling import sample_of_size
from tallyword.operators.tiles import compare_in_tiles
from tallyword.sources.workspace import materialize

_ESTIMATES_SCHEMA = "_question bigint, _row bigint, _distance bigint"
_DISTANCE_SCALE = 1 << 24
_NO_ROW = np.iinfo(np.int64).max
_VALUES_AT_ONCE, _ROWS_AT_ONCE = 1 << 20, 1_024
_MIN_QUERIES_PER_TILE = 256


@dataclass(frozen=True)
class CodedIndex:
    """A vector index made of a cell `tree` and, for each level, the PQ `codes` of the rows in its leaf cells."""

    tree: CellTree
    quantizer: ProductQuantizer
    codes: list[DataFrame]
    apart: ExclusionKeys | None

    @classmethod
    def of(
        cls,
        corpus: DataFrame,
        width: int,
        k: int,
        max_cell_rows: int,
        block_rows: int,
        apart: ExclusionKeys | None = None,
        folder: str | None = None,
    ) -> "CodedIndex | None":
        """Fit centroids and codebooks to one fixed-size sample, then assign and encode every row.

        Return None if there are no valid vectors. If `folder` is set, each step is checkpointed there and reused.
        """
        spark = corpus.sparkSession

        @cache
        def sample_corpus() -> tuple[np.ndarray, int]:
            valid_vectors = corpus.filter(array_size(EMBEDDING_COLUMN) == width)
            row_count = valid_vectors.count()
            sample_df = sample_of_size(
                valid_vectors, id_columns(corpus), SAMPLE_ROWS, row_count
            )
            return (
                unit_vectors(sample_df.select(EMBEDDING_COLUMN).toArrow(), width)[1],
                row_count,
            )

        def fit_codebooks() -> np.ndarray:
            codebooks = ProductQuantizer.fit(sample_corpus()[0]).codebooks
            return codebooks.reshape(len(codebooks), -1)

        centres = kept_matrix(
            spark, folder, "centres", lambda: fit_top_level_centres(*sample_corpus())
        )
        if not len(centres):
            return None
        build_tree = partial(
            CellTree.of,
            corpus,
            centres,
            k,
            max_cell_rows,
            block_rows,
            folder,
            apart and apart.corpus,
        )
        tree, codewords = run_concurrently(
            spark,
            [
                build_tree,
                partial(kept_matrix, spark, folder, "codebooks", fit_codebooks),
            ],
        )
        quantizer = ProductQuantizer(
            codewords.astype(np.float32).reshape(
                len(codewords), -1, subvector_width(width)
            )
        )

        def encode_members(members: DataFrame) -> DataFrame:
            rows = members.select(
                _hash_key(members, "_row"),
                *_tile_columns(apart and apart.corpus),
                EMBEDDING_COLUMN,
            )
            schema = rows.withColumnRenamed(EMBEDDING_COLUMN, "code").schema
            return rows.mapInArrow(partial(_encode, quantizer, width), schema)

        levels = enumerate(tree.members)
        codes = [
            kept_rows(spark, folder, f"codes-{level}", partial(encode_members, members))
            for level, members in levels
        ]
        return cls(tree, quantizer, codes, apart)

    def search(
        self,
        queries: DataFrame,
        num_queries: int,
        k: int,
        num_probes: int,
        shortlist: int,
    ) -> DataFrame:
        """Return each query's top `k` of `shortlist` PQ candidates. `queries` must be packed and materialized."""
        width = self.tree.centres.shape[1]
        block_rows = self.tree.block_rows
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        queries_per_tile = min(
            block_rows, max(_MIN_QUERIES_PER_TILE, num_queries // (2 * parallelism))
        )
        scan = partial(_scan_codes, self.quantizer, width, shortlist)

        def estimate_distances(routed: DataFrame, codes: DataFrame) -> DataFrame:
            columns = (
                _hash_key(routed, "_question"),
                *_tile_columns(self.apart and self.apart.questions),
                EMBEDDING_COLUMN,
            )
            codes_per_tile = block_rows * 4 * subvector_width(width)
            return compare_in_tiles(
                routed.select(*columns),
                codes,
                scan,
                _ESTIMATES_SCHEMA,
                queries_per_tile,
                codes_per_tile,
            )

        estimates = union_all(
            map(estimate_distances, self.tree.route(queries, num_probes), self.codes)
        )
        candidates = top_per_group(
            estimates, ["_question"], ["_distance", "_row"], shortlist, "_place"
        )
        return self._ranked_exactly(
            queries, candidates, math.ceil(num_queries * shortlist / block_rows), k
        )

    def _ranked_exactly(
        self, queries: DataFrame, pairs: DataFrame, batches: int, k: int
    ) -> DataFrame:
        """Rerank candidates by exact cosine similarity.

        Queries are hashed into batches. A corpus row is sent at most once per batch, however many queries need it.
        """
        corpus = self.tree.placed.drop("cells")
        width = self.tree.centres.shape[1]
        batch_id = pmod("_question", lit(batches))
        shortlisted = pairs.groupBy(batch_id.alias("_batch"), "_row").agg(
            collect_list("_question").alias("_questions")
        )
        candidate_rows = join_lookup(
            corpus.select("*", _hash_key(corpus, "_row")),
            materialize(shortlisted, "shortlists"),
            "_row",
        )
        batched_queries = queries.select(
            "*", _hash_key(queries, "_question")
        ).withColumn("_batch", batch_id)
        cogrouped = in_groups(batched_queries, "_batch").cogroup(
            in_groups(candidate_rows.drop("_row"), "_batch")
        )
        schema = candidate_schema(queries, corpus)
        candidates = cogrouped.applyInArrow(
            lambda asked, rows: _score_candidates(asked, rows, width), schema
        )
        return rank_candidates(candidates, queries, corpus, k)


def _hash_key(vectors: DataFrame, name: str) -> Column:
    return KeyedRandom(id_columns(vectors)).bits("key").alias(name)


def _tile_columns(group_col: str | None) -> list[Column]:
    """Return columns for a routed vector's assigned cells, their parent cell and its exclusion key."""
    parent = array(expr(f"cells[0] DIV {FAN_OUT}")).alias("cells")
    return [
        col("cells").alias("parts"),
        parent,
        (col(group_col) if group_col else lit(None).cast("int")).alias("group"),
    ]


def _encode(
    quantizer: ProductQuantizer, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in pa.table(batch).to_batches(max(1, _VALUES_AT_ONCE // width)):
            codes = quantizer.encode(unpack_unit_vectors(rows, width))
            packed = pa.Array.from_buffers(
                pa.binary(codes.shape[1]), len(codes), [None, pa.py_buffer(codes)]
            )
            yield rows.drop_columns(EMBEDDING_COLUMN).append_column(
                "code", packed.cast(pa.binary())
            )


def _scan_codes(
    quantizer: ProductQuantizer,
    width: int,
    shortlist: int,
    asked: pa.Table,
    coded: pa.Table,
) -> pa.Table:
    """Return each query's top candidates in a tile, scoring each cell only against the queries that probe it."""
    coded = coded.sort_by("_row")
    code_bytes = b"".join(
        b"".join(chunk["code"].to_numpy()) for _, chunk in _iter_table_slices(coded)
    )
    codes = np.frombuffer(code_bytes, np.uint8).reshape(-1, len(quantizer.codebooks))
    queries = np.empty((len(asked), quantizer.codebooks[:, 0].size), np.float32)
    for row_slice, chunk in _iter_table_slices(asked):
        queries[row_slice] = quantizer.as_questions(unpack_unit_vectors(chunk, width))
    row_groups, query_groups = ExclusionKeys.group_numbers(
        coded["group"], asked["group"]
    )
    row_cells, probed_cells = (
        pc.list_flatten(table["parts"]).to_numpy() for table in (coded, asked)
    )
    probe_to_query = pc.list_parent_indices(asked["parts"]).to_numpy()

    # Pack the distance and row index into one integer so that ties go to the lowest key regardless of tiling.
    best = np.full((len(asked), shortlist), _NO_ROW)
    for cell in np.intersect1d(row_cells, probed_cells):
        query_idx = probe_to_query[probed_cells == cell]
        member_idx = np.flatnonzero(row_cells == cell)
        num_chunks = math.ceil(
            len(member_idx) * (len(query_idx) + width) / _VALUES_AT_ONCE
        )
        cell_queries = queries[query_idx]
        for row_idx in np.array_split(member_idx, min(len(member_idx), num_chunks)):
            distances = (
                2 - quantizer.estimate(cell_queries, codes[row_idx])
            ) * _DISTANCE_SCALE
            sort_keys = distances.astype(np.int64) << 32 | row_idx
            sort_keys[query_groups[query_idx, None] == row_groups[row_idx]] = _NO_ROW
            best[query_idx] = np.partition(
                np.hstack([best[query_idx], sort_keys]), shortlist - 1, axis=1
            )[:, :shortlist]

    valid_mask = best != _NO_ROW
    keys = asked["_question"].take(valid_mask.nonzero()[0]), coded["_row"].take(
        best[valid_mask] & 0xFFFFFFFF
    )
    return pa.table([*keys, best[valid_mask] >> 32], ["_question", "_row", "_distance"])


def _iter_table_slices(table: pa.Table) -> Iterator[tuple[slice, pa.Table]]:
    """Yield (slice, chunk) pairs, since converting a whole tile at once takes many times the memory of the result."""
    row_slices = (
        slice(start, start + _ROWS_AT_ONCE)
        for start in range(0, len(table), _ROWS_AT_ONCE)
    )
    return ((row_slice, table[row_slice]) for row_slice in row_slices)


def _score_candidates(asked: pa.Table, candidates: pa.Table, width: int) -> pa.Table:
    query_idx = pc.index_in(
        pc.list_flatten(candidates["_questions"]), asked["_question"]
    ).to_numpy()
    row_idx = pc.list_parent_indices(candidates["_questions"]).to_numpy()
    queries = unpack_unit_vectors(asked, width)
    vectors = unpack_unit_vectors(candidates, width)
    chunks = np.array_split(
        np.arange(len(row_idx)), 1 + len(row_idx) * width // _VALUES_AT_ONCE
    )
    similarities = np.concatenate(
        [
            np.einsum("ij,ij->i", queries[query_idx[chunk]], vectors[row_idx[chunk]])
            for chunk in chunks
        ]
    )
    return as_candidates(
        asked.drop_columns([EMBEDDING_COLUMN, "_question", "_batch"]).take(query_idx),
        candidates.drop_columns([EMBEDDING_COLUMN, "_questions", "_batch"]).take(
            row_idx
        ),
        similarities,
    )
