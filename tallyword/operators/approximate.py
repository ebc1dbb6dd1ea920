"""Approximate nearest neighbor search with measured recall, for when queries and corpus are too large for `nearest`.

Inputs and hits have the same schema as in `nearest`, and every similarity is an exact cosine. A hit is correct if it is
at least as similar as the query's true k-th neighbor, so ties count. Recall is the fraction of correct hits.
"""

import logging
import math
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count_if, flatten, var_pop

from tallyword.functions.columns import literal_dataframe
from tallyword.functions.vectors import (
    EMBEDDING_COLUMN,
    id_columns,
    unpack_unit_vectors,
)
from tallyword.operators.cell_tree import CellTree
from tallyword.operators.coded_index import CodedIndex
from tallyword.operators.joins import null_safe_join_condition
from tallyword.operators.nearest import (
    BLOCK_VALUES,
    ExclusionKeys,
    nearest,
    pack_valid_vectors,
)
from tallyword.operators.partitioning import run_concurrently
from tallyword.operators.question_cells import QuestionCells
from tallyword.operators.sampling import sample_of_size
from tallyword.sources.workspace import materialize

logger = logging.getLogger(__name__)

# A cell with more corpus rows than this is split into smaller ones.
CELL_ROWS = 4_096
# Above this many (query, corpus row) pairs, clustering the queries is worth trying.
APPROX_PAIR_THRESHOLD = 1 << 30

_TIE_TOLERANCE = 1e-6
_STANDARD_ERRORS = 3
_SHORTLIST_PER_HIT = 4
_LONGEST_SHORTLIST_PER_HIT = 256
# Tuning on the sample pays off only if the query count exceeds this multiple of the sample size.
_QUERIES_PER_TUNING_QUERY = 16
# Query clustering is abandoned if each cell would need to scan more than this fraction of the corpus.
_MAX_PROBE_FRACTION = 1 / 8


@dataclass(frozen=True)
class RecallEstimate:
    """Recall (`share`) on a sample of `questions` queries, and its lower confidence bound (`floor`) for all queries."""

    share: float
    floor: float
    questions: int


@dataclass(frozen=True)
class ApproximateHits:
    """Materialized `hits` with their recall and search parameters. `probes` is None if the search was exact."""

    hits: DataFrame
    recall: RecallEstimate
    probes: int | None
    shortlist: int | None

    def report(self) -> DataFrame:
        """Return the search metrics as a single row, to be stored alongside the hits."""
        metrics = (
            self.recall.share,
            self.recall.floor,
            self.recall.questions,
            self.probes,
            self.shortlist,
        )
        schema = "recall double, recall_floor double, measured_questions bigint, probes int, shortlist int"
        return literal_dataframe(self.hits.sparkSession, [metrics], schema)


def approximate_nearest_neighbors(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    width: int,
    min_recall: float = 0.9,
    apart: ExclusionKeys | None = None,
    index_dir: str | None = None,
    measured_questions: int = 1_000,
    cell_rows: int = CELL_ROWS,
    block_values: int = BLOCK_VALUES,
    many_pairs: int = APPROX_PAIR_THRESHOLD,
) -> ApproximateHits:
    """Find `k` neighbors per query with recall of at least `min_recall`, or fewer only if too few rows are eligible.

    Every corpus row is assigned to a cell and quantized. A query scans the codes in its nearest cells, and the top
    candidates are reranked by their full vectors. One exact search on a sample of `measured_questions` queries sets the
    initial probe count. Probe count and shortlist size are doubled until the sample recall, minus three standard
    errors, meets the target; after six doublings it falls back to exact search. For large query sets, this tuning runs
    on the sample alone, and the full set is then searched once.

    Above `many_pairs` (query, corpus row) pairs, and without `apart`, clustering the queries is tried first. Each query
    then probes its own cell, whose shortlist holds the rows nearest to the centroid and is sized to meet the same
    recall target. The corpus index is built and searched only if that shortlist is a large fraction of the corpus.

    The corpus is read several times, so pass materialized vectors. Its cells and codes are persisted in `index_dir`,
    which may be reused only with the same corpus, `k` and `apart`.
    """
    spark = corpus.sparkSession
    block_rows = max(1, block_values // width)
    build_index = partial(
        CodedIndex.of, corpus, width, k, cell_rows, block_rows, apart, index_dir
    )
    exact_search = partial(
        nearest, corpus=corpus, k=k, width=width, block_values=block_values, apart=apart
    )

    all_queries = materialize(pack_valid_vectors(queries, width), "questions")
    total = all_queries.count()

    @cache
    def sample_with_ground_truth() -> tuple[DataFrame, DataFrame]:
        sampled = materialize(
            sample_of_size(all_queries, id_columns(queries), measured_questions, total),
            "questions",
        )
        return sampled, materialize(exact_search(sampled), "best-hits")

    if not apart and total > measured_questions and total * corpus.count() > many_pairs:
        cluster_queries = partial(
            QuestionCells.of, all_queries, total, corpus, width, k, index_dir
        )
        cells, (sample, ground_truth) = run_concurrently(
            spark, [cluster_queries, sample_with_ground_truth]
        )
        search_depth = cells.reach_for(sample, ground_truth, (1 + 2 * min_recall) / 3)
        while search_depth and search_depth <= _MAX_PROBE_FRACTION * cells.full_reach:
            hits = materialize(
                cells.search(all_queries, k, search_depth, block_values), "hits"
            )
            if hits.count() < k * total:
                hits = materialize(
                    _backfill_with_exact_search(hits, all_queries, k, exact_search),
                    "hits",
                )
            recall = measure_recall(hits, ground_truth, id_columns(queries), total)
            shortlist = math.ceil(cells.rows.count() * search_depth / cells.full_reach)
            logger.info(
                "%s cells of questions with about %s rows each give %s",
                len(cells.centres),
                shortlist,
                recall,
            )
            if recall.floor >= min_recall:
                return ApproximateHits(hits, recall, 1, shortlist)
            search_depth *= 2

    index, (sample, ground_truth) = run_concurrently(
        spark, [build_index, sample_with_ground_truth]
    )
    probes = index and _estimate_probe_count(
        index.tree, sample, ground_truth, (1 + min_recall) / 2
    )
    if not probes:
        return ApproximateHits(
            materialize(exact_search(all_queries), "hits"),
            RecallEstimate(1.0, 1.0, 0),
            None,
            None,
        )

    probes = max(probes, k)
    shortlist = _SHORTLIST_PER_HIT * k
    tuning_sets = [(sample, measured_questions)] * (
        total > _QUERIES_PER_TUNING_QUERY * measured_questions
    )
    for query_df, query_count in [*tuning_sets, (all_queries, total)]:
        while True:
            hits = (
                index.search(query_df, query_count, k, probes, shortlist)
                if probes
                else exact_search(query_df)
            )
            hits = materialize(hits, "hits")
            if probes and hits.count() < k * query_count:
                hits = materialize(
                    _backfill_with_exact_search(hits, query_df, k, exact_search), "hits"
                )
            recall = measure_recall(hits, ground_truth, id_columns(queries), total)
            logger.info(
                "%s probes and a shortlist of %s give %s", probes, shortlist, recall
            )
            if recall.floor >= min_recall or not probes:
                break
            at_shortlist_limit = shortlist >= _LONGEST_SHORTLIST_PER_HIT * k
            probes, shortlist = (
                (None, None) if at_shortlist_limit else (2 * probes, 2 * shortlist)
            )
    return ApproximateHits(hits, recall, probes, shortlist)


def measure_recall(
    hits: DataFrame, truth: DataFrame, ids: list[str], population: int
) -> RecallEstimate:
    """Estimate recall of `hits` from the ground `truth` for a random sample of `population` queries, keyed by `ids`."""
    thresholds = (
        truth.groupBy(ids)
        .agg(F.min("similarity").alias("_bar"), F.count("*").alias("_wanted"))
        .alias("best")
    )
    recall_expr = count_if(col("similarity") >= col("_bar") - _TIE_TOLERANCE) / F.max(
        "_wanted"
    )
    joined_df = thresholds.join(
        hits.alias("found"), null_safe_join_condition("best", "found", ids), "left"
    )
    recall_per_query = joined_df.groupBy([f"best.{name}" for name in ids]).agg(
        recall_expr.alias("_share")
    )
    count, mean, variance = recall_per_query.agg(
        F.count("*"), avg("_share"), var_pop("_share")
    ).first()
    if not count:
        return RecallEstimate(1.0, 1.0, 0)
    return RecallEstimate(
        mean,
        mean - _STANDARD_ERRORS * math.sqrt(variance * (1 / count - 1 / population)),
        count,
    )


def _estimate_probe_count(
    tree: CellTree, sample: DataFrame, truth: DataFrame, target_recall: float
) -> int | None:
    """Return how many nearest top-level cells to probe for `target_recall` on the sample, or None if it has no hits."""
    hit_cells = truth.join(tree.placed.drop(EMBEDDING_COLUMN), id_columns(tree.placed))
    target_cells = hit_cells.groupBy(id_columns(sample)).agg(
        flatten(collect_list("cells")).alias("cells")
    )
    queries = (
        sample.join(target_cells, id_columns(sample))
        .select(EMBEDDING_COLUMN, "cells")
        .toArrow()
    )
    if not queries.num_rows:
        return None
    scores = np.round(
        unpack_unit_vectors(queries, tree.centres.shape[1]) @ tree.centres.T, 9
    )
    scores = scores[pc.list_parent_indices(queries["cells"]).to_numpy()]
    target_scores = np.take_along_axis(
        scores, pc.list_flatten(queries["cells"]).to_numpy()[:, None], axis=1
    )
    return int(
        np.quantile(
            (scores >= target_scores).sum(axis=1), target_recall, method="higher"
        )
    )


def _backfill_with_exact_search(
    hits: DataFrame, queries: DataFrame, k: int, exact_search: partial
) -> DataFrame:
    """Fall back to exact search for queries whose probed cells had fewer than `k` eligible rows."""
    ids = id_columns(queries)
    complete_queries = hits.filter(col("hit_rank") == k).select(ids).alias("served")
    join_condition = null_safe_join_condition("own", "served", ids)
    fallback_hits = exact_search(
        queries.alias("own").join(complete_queries, join_condition, "anti")
    )
    return (
        hits.alias("own")
        .join(complete_queries, join_condition, "semi")
        .unionByName(fallback_hits)
    )
