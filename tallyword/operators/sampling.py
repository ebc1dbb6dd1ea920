"""Deterministic sampling: the same seed selects the same rows regardless of row order or partitioning."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    log1p,
    log2,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from tallyword.functions.columns import ColumnOrName, nested_literal
from tallyword.functions.draws import DEFAULT_SEED, KeyedRandom
from tallyword.operators.partitioning import (
    target_parallelism,
    run_concurrently,
    estimate_task_count,
)
from tallyword.operators.ranking import top_per_group
from tallyword.sources.table import Table
from tallyword.sources.workspace import materialize


def sample_by_key(
    df: DataFrame, keys: Sequence[str], rate: Column | float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each key, with all of its rows, with probability `rate`, which may vary by row."""
    return df.filter(KeyedRandom(keys, seed).fraction("sample") < rate)


def sample_of_size(
    df: DataFrame,
    keys: Sequence[str],
    size: int,
    row_count: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample up to `size` of the `row_count` rows, in random order. Rows are pre-filtered to keep the sort small."""
    random_value = KeyedRandom(keys, seed).fraction("seeds")
    return (
        df.filter(
            random_value * (df.count() if row_count is None else row_count) < 2 * size
        )
        .orderBy(random_value)
        .limit(size)
    )


def assign_train_eval_split(
    keys: Sequence[ColumnOrName], eval_fraction: float = 0.2, seed: int = DEFAULT_SEED
) -> Column:
    """Assign each row to 'train' or 'eval'. Rows with the same key share a split, which prevents data leakage."""
    return KeyedRandom(keys, seed).choice(
        "split", {"train": 1 - eval_fraction, "eval": eval_fraction}
    )


def deduplicate_examples(
    examples: DataFrame, text_col: str, label_col: str
) -> DataFrame:
    """Deduplicate to (text, label, weight). Weights are log-scaled counts, so that mass mailings cannot dominate."""
    weight = (1 + floor(log2(count("*")))).alias("weight")
    return examples.groupBy(
        col(text_col).alias("text"), col(label_col).alias("label")
    ).agg(weight)


def store_split(df: DataFrame, folder: str) -> list[DataFrame]:
    """Overwrite the `train` and `eval` tables in `folder` according to `split`, and return both stored DataFrames."""

    def write_split(split: str) -> DataFrame:
        return Table(df.sparkSession, f"{folder}/{split}").replace(
            df.filter(col("split") == split)
        )

    return run_concurrently(
        df.sparkSession, [partial(write_split, "train"), partial(write_split, "eval")]
    )


def sample_per_group(
    df: DataFrame,
    keys: Sequence[str],
    size: int,
    rank_col: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample up to `size` rows per group, uniformly and without replacement. Duplicate rows are separate candidates.

    Each row gets a random arrival time and the earliest are selected. Duplicates are counted first, and only their
    `size` earliest times are generated: with n copies remaining, the gap to the next is an exponential divided by n.
    Large inputs are sampled eagerly and materialized, with a task count that scales with the input size.
    """
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    rng = KeyedRandom(df.columns, seed)
    gaps = [
        when(
            col("_copies") > i,
            -log1p(-rng.fraction(f"wait {i}")) / (col("_copies") - i),
        )
        for i in range(size)
    ]
    arrivals = row_counts.withColumn("_time", explode(array(*accumulate(gaps)))).filter(
        col("_time").isNotNull()
    )
    sampled = top_per_group(
        arrivals.drop("_copies"), keys, ["_time", *df.columns], size, rank_col
    ).drop("_time")
    with target_parallelism(df.sparkSession, num_tasks := estimate_task_count(df)):
        return materialize(sampled, "sample") if num_tasks > 1 else sampled


def sample_children(
    parents: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    limit: int,
    child_col: str,
    rank_col: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per child: sample each candidate by its probability, then randomly keep up to `limit` per parent.

    Sampling runs on an array within the parent row, so only the selected children are exploded into rows.
    """
    candidates = nested_literal(
        [
            {"value": value, "chance": probability}
            for value, probability in probabilities.items()
        ],
        "array<struct<value: string, chance: double>>",
    )

    def make_rng(candidate: Column) -> KeyedRandom:
        return KeyedRandom([*keys, candidate["value"]], seed)

    sampled = F.filter(
        candidates,
        lambda candidate: make_rng(candidate).fraction("keep") < candidate["chance"],
    )
    shuffled = sort_array(
        transform(
            sampled,
            lambda candidate: struct(
                make_rng(candidate).bits("order"), candidate["value"].alias("value")
            ),
        )
    )
    children = parents.select(
        "*", posexplode(F.slice(shuffled, 1, limit)["value"]).alias(rank_col, child_col)
    )
    return children.withColumn(rank_col, col(rank_col) + 1)
