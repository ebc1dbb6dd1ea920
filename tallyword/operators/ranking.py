"""Top-N rows per group and rank fusion.

Spark applies a rank limit within each task before the shuffle, so even a heavily skewed group shuffles only `limit`
rows per task.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tallyword.functions.columns import ColumnOrName

# Smoothing constant that dampens the top ranks in reciprocal rank fusion, as proposed in the original paper.
_FUSION_OFFSET = 60


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows of each group in the given sort order, numbered from 1 in `rank_column`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group in the given sort order."""
    return top_per_group(df, keys, order_by, 1, "_position").drop("_position")


def fuse_rankings(
    rankings: Mapping[str, DataFrame], query_column: str, item_column: str
) -> DataFrame:
    """Merge short ranked lists by reciprocal rank fusion (Cormack et al., 2009).

    Each input has `query_column`, `item_column` and hit_rank. The result keeps every hit from any input, with a new
    hit_rank, its score, and its original rank in a column named after each input.
    """
    ranking_dfs = [
        hits.select(query_column, item_column, col("hit_rank").alias(name))
        for name, hits in rankings.items()
    ]
    merged_df = reduce(
        lambda left, right: left.join(right, [query_column, item_column], "full"),
        ranking_dfs,
    )
    score = sum(
        coalesce(1 / (_FUSION_OFFSET + col(name)), lit(0.0)) for name in rankings
    )
    fused_rank = F.row_number().over(
        Window.partitionBy(query_column).orderBy(score.desc(), item_column)
    )
    return merged_df.select(
        query_column,
        fused_rank.alias("hit_rank"),
        item_column,
        score.alias("score"),
        *rankings
    )
