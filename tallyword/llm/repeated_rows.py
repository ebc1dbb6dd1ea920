"""Handling of duplicate rows that match on every column, including the id.

Hash partitioning cannot spread identical rows across tasks, so they are aggregated into counts instead. Detection
reads only the doc_id column, and rows with a unique id are never shuffled for it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    nullifzero,
    sequence,
    sqrt,
    xxhash64,
)

from tallyword.llm.steps import stored
from tallyword.operators.joins import join_lookup
from tallyword.operators.ranking import first_per_group


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Return the distinct rows."""
    return _apply_to_duplicate_ids(df, DataFrame.distinct)


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the first row for each doc_id, sorting by all columns in schema order with nulls first."""
    return _apply_to_duplicate_ids(
        df, lambda duplicates: first_per_group(duplicates, ["doc_id"], df.columns)
    )


def with_copy_numbers(df: DataFrame) -> DataFrame:
    """Add a `copy` column that distinguishes identical rows: null for the first, then 1, 2 and so on.

    Spark's hash functions skip nulls, so the extra column does not change the hash of a row without duplicates.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def assign_copy_numbers(duplicates: DataFrame) -> DataFrame:
        # Explode the counts back into rows in two stages to limit the fan-out from any single row.
        count = col("_count")
        run_start = col("_first")
        stride = ceil(sqrt(count))
        row_counts = duplicates.groupBy(df.columns).agg(F.count("*").alias("_count"))
        runs = row_counts.withColumn(
            "_first", explode(sequence(lit(0), count - 1, stride))
        )
        copy_numbers = explode(
            sequence(run_start, least(run_start + stride, count) - 1)
        )
        copies = runs.repartition(n_partitions, *df.columns, run_start).select(
            *df.columns, copy_numbers.alias("copy")
        )
        return copies.withColumn("copy", nullifzero("copy"))

    return _apply_to_duplicate_ids(
        df.withColumn("copy", lit(None).cast("bigint")), assign_copy_numbers
    )


def _apply_to_duplicate_ids(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to rows with a duplicate doc_id, treating nulls as equal. Other rows pass through unchanged."""
    keyed = df.withColumn("_id_hash", xxhash64("doc_id"))
    duplicate_ids = keyed.groupBy("_id_hash").count().filter("count > 1")
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = stored(duplicate_ids, "recurring-ids")
    flagged = join_lookup(
        keyed,
        duplicate_ids.toDF("_id_hash", "_rows"),
        "_id_hash",
        "left",
        rows_per_key=duplicate_ids,
    )
    unique, duplicates = (
        flagged.filter(predicate("_rows")).select(df.columns)
        for predicate in (isnull, isnotnull)
    )
    return unique.unionByName(transform(duplicates))
