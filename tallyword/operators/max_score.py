"""Batch top-k document retrieval that avoids scoring every document sharing a term with a search.

Implements MaxScore (Turtle and Flood, 1995) over blocks of postings with similar weights (Ding and Suel, 2011). Each
search orders its terms by maximum score contribution, and a document is scored under the first term it contains. Its
upper bound is then the block's maximum weight for that term plus the maximum contributions of the later terms. Blocks
are processed in descending order of upper bound, in growing batches, and are pruned if they cannot reach the search's
current k-th score. A term that occurs in every document is therefore only looked up for candidates found through other
terms, instead of being joined to the whole corpus.

A highly selective filter may leave fewer than k hits, and so no pruning threshold. Each block is therefore evaluated
once per distinct filter, and only the matching documents are joined to the searches that use that filter.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    first,
    floor,
    get,
    inline,
    isnull,
    lit,
    map_contains_key,
    sort_array,
    struct,
    when,
)

from tallyword.operators.joins import join_lookup, join_salted, union_all
from tallyword.operators.ranking import top_per_group
from tallyword.sources.workspace import materialize

# Scores are rounded to this many decimals for ranking, so pruning allows two units in the last place to preserve ties.
SCORE_DECIMALS = 6

_FILTERED_BLOCK = ["term", "block", "_filter"]
_BLOCKS_PER_UNIT = 32
_FIRST_ROWS_PER_HIT, _GROWTH = 16, 64


@dataclass(frozen=True)
class WeightedDocuments:
    """Materialized documents with a `key`, `attributes` and `weights`, a map from term to a small positive number.

    `rarity` is the multiplier for a term's weights, expressed in terms of its document frequency `documents_with_term`.
    """

    rows: DataFrame
    key: str
    attributes: Sequence[str]
    rarity: Column

    def best(self, searches: DataFrame, predicate: Column, limit: int) -> DataFrame:
        """Return the top `limit` hits per search: search_id, hit_rank, key, score and attributes.

        `searches` must be materialized and have `terms` and a unique `_search`. `predicate` compares attributes with
        additional search columns, which must not be maps. Ties go to the lower key.
        """
        plans = materialize(
            _build_search_plans(searches, self._blocks()), "search-plans"
        )
        search_terms = plans.select("_search", "search_id", "terms")
        # Add a placeholder field because Parquet cannot store an empty struct.
        filter_params = struct(
            lit(0).alias("_any"), *searches.drop(*search_terms.columns).columns
        ).alias("_filter")
        pending = plans.select("_search", filter_params, inline("blocks"))
        hits, depth = [], _FIRST_ROWS_PER_HIT * limit
        while True:
            in_batch = col("rows_before") < depth
            candidates = self.scored(pending.filter(in_batch), search_terms, predicate)
            merged = union_all(
                [candidates, *(previous.drop("hit_rank") for previous in hits)]
            )
            order = [F.round("score", SCORE_DECIMALS).desc(), self.key]
            hits = [
                materialize(
                    top_per_group(merged, ["_search"], order, limit, "hit_rank"), "hits"
                )
            ]
            pending = pending.filter(~in_batch)
            depth = depth * _GROWTH
            kth_hits = hits[0].filter(col("hit_rank") == limit)
            if (
                pending.isEmpty()
                or (
                    pending := materialize(_prune_blocks(pending, kth_hits), "blocks")
                ).isEmpty()
            ):
                return hits[0].select(
                    "search_id", "hit_rank", self.key, "score", *self.attributes
                )

    def scored(
        self, blocks: DataFrame, searches: DataFrame, predicate: Column
    ) -> DataFrame:
        """Compute exact scores for the documents in each search's `blocks`. With few blocks, this is a plain scan."""
        postings = join_lookup(
            self._postings(),
            blocks.select(_FILTERED_BLOCK).distinct(),
            ["term", "block"],
        )
        filtered = (
            postings.select("*", "_filter.*")
            .filter(predicate)
            .select(*self.rows.columns, *_FILTERED_BLOCK)
        )
        candidates = join_lookup(
            filtered, blocks.select(*_FILTERED_BLOCK, "_search"), _FILTERED_BLOCK
        )
        matched_terms = F.filter(
            "terms", lambda entry: map_contains_key("weights", entry["term"])
        )
        pairs = join_lookup(candidates, searches, "_search").withColumn(
            "held", matched_terms
        )
        score = expr(
            "aggregate(held, 0D, (total, own) -> total + own.rarity * weights[own.term])"
        )
        first_term_pairs = pairs.filter(get("held", 0)["term"] == col("term"))
        return first_term_pairs.select(
            "_search", "search_id", self.key, score.alias("score"), *self.attributes
        )

    def _postings(self) -> DataFrame:
        postings = self.rows.select("*", explode("weights").alias("term", "weight"))
        return postings.withColumn("block", floor(col("weight") * _BLOCKS_PER_UNIT))

    def _blocks(self) -> DataFrame:
        """Return each block's size, term rarity, and maximum score contribution per block (`most`) and term (`top`)."""
        aggregates = (count("*").alias("size"), F.max("weight").alias("most"))
        term_window = Window.partitionBy("term")
        blocks = self._postings().groupBy("term", "block").agg(*aggregates)
        with_doc_freq = blocks.withColumn(
            "documents_with_term", F.sum("size").over(term_window)
        )
        block_stats = with_doc_freq.withColumns(
            {"rarity": self.rarity, "top": F.max("most").over(term_window)}
        )
        return block_stats.selectExpr(
            "term",
            "block",
            "size",
            "rarity",
            "most * rarity AS most",
            "top * rarity AS top",
        )


def _build_search_plans(searches: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each search with its indexed `terms`, ordered by maximum contribution, and their `blocks`.

    Each block carries its score upper bound and the number of rows in that search's higher-ranked blocks.
    """
    search_fields = struct(*searches.drop("_search", "terms").columns).alias("own")
    search_blocks = join_salted(
        searches.select("_search", search_fields, explode("terms").alias("term")),
        blocks,
        "term",
    )
    is_top_block = col("most") == col("top")
    search_window = Window.partitionBy("_search")
    max_score_sum = F.sum(when(is_top_block, col("top")))
    later_terms_bound = max_score_sum.over(search_window) - max_score_sum.over(
        search_window.orderBy(desc("top"), "term")
    )
    rows_before = F.sum("size").over(
        search_window.orderBy(desc("bound"), "term", "block")
    ) - col("size")
    return (
        search_blocks.withColumn("bound", col("most") + later_terms_bound)
        .withColumn("rows_before", rows_before)
        .groupBy("_search")
        .agg(
            first("own").alias("own"),
            sort_array(collect_set(struct(-col("top"), "term", "rarity"))).alias(
                "terms"
            ),
            collect_list(struct("term", "block", "size", "bound", "rows_before")).alias(
                "blocks"
            ),
        )
        .select("_search", "own.*", "terms", "blocks")
    )


def _prune_blocks(blocks: DataFrame, kth_hits: DataFrame) -> DataFrame:
    thresholds = kth_hits.select(
        "_search", (col("score") - 2 * 10.0**-SCORE_DECIMALS).alias("bar")
    )
    return (
        blocks.join(thresholds, "_search", "left")
        .filter(isnull("bar") | (col("bound") >= col("bar")))
        .drop("bar")
    )
