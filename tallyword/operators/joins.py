"""Union helpers and joins that handle data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyword.operators.bloom import bloom_filter_rows
from tallyword.operators.key_ranges import find_dense_ranges
from tallyword.operators.partitioning import estimated_bytes, fits_broadcast

HOT_KEY_ROWS = 20_000
_HOT_KEY_SAMPLE_COUNT = 50
# Salt at most this many of the hottest keys per task. Any key ranked lower holds at most a quarter of an average
# task's rows.
_SALTED_KEYS_PER_TASK = 4
_MIN_FILTER_BYTES = 64 << 10
_FILTER_BYTES_PER_KEY = 2


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def null_safe_join_condition(
    left_alias: str, right_alias: str, keys: Sequence[str]
) -> Column:
    """Build a null-safe equality condition on `keys` between two aliased DataFrames."""
    return reduce(
        and_,
        (
            col(f"{left_alias}.{key}").eqNullSafe(col(f"{right_alias}.{key}"))
            for key in keys
        ),
    )


def narrowed_to(
    rows: DataFrame, wanted: DataFrame, key: str, max_filter_bytes: int = 128 << 20
) -> DataFrame:
    """Pre-filter `rows` by the join keys in `wanted`, without shuffling `rows`.

    Keys under the session's broadcast threshold are applied as an exact semi join. Larger key sets use a Bloom filter
    sized to match their files, capped at `max_filter_bytes`. If the keys exceed its capacity, key ranges in which most
    rows match bypass the filter, and it holds only the keys outside them. The min/max key bounds are also pushed down
    to the scan. False positives may remain, so the caller still has to join.
    """
    keys = wanted.select(key)
    if fits_broadcast(keys):
        return rows.join(broadcast(keys), key, "left_semi")
    in_range = rows.filter(
        col(key).between(keys.agg(F.min(key)).scalar(), keys.agg(F.max(key)).scalar())
    )
    filter_bytes = max(_MIN_FILTER_BYTES, estimated_bytes(keys))
    exceeds_capacity = (
        filter_bytes > max_filter_bytes
        and _FILTER_BYTES_PER_KEY * keys.count() > max_filter_bytes
    )
    dense_ranges = find_dense_ranges(rows, keys, key) if exceeds_capacity else []
    return bloom_filter_rows(
        in_range, keys, key, min(filter_bytes, max_filter_bytes), dense_ranges
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    **salting,
) -> DataFrame:
    """Inner or left join `rows` to a materialized `lookup` table of any size with one or a few rows per key.

    Broadcasts the lookup if its files are under the session's broadcast threshold, and otherwise uses `join_salted`.
    """
    if fits_broadcast(lookup):
        return rows.join(
            broadcast(lookup), on if isinstance(on, str) else list(on), how
        )
    return join_salted(rows, lookup, on, how, **salting)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    rows_per_key: DataFrame | None = None,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join like `join_lookup` when the lookup is large or its size is unknown until it is computed.

    Null keys and keys with at least `hot_key_rows` rows are salted: their rows are distributed across many tasks, and
    the matching lookup rows are replicated to each. Hot keys are detected by sampling unless the caller provides
    `rows_per_key` (the join keys and `count`). Either way they affect only load balancing, never the join result.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(rows):
        return rows.join(lookup, keys, how)
    if rows_per_key is None:
        fraction = min(1.0, _HOT_KEY_SAMPLE_COUNT / hot_key_rows)
        sample = rows.select(*keys).sample(fraction, seed=0)
        rows_per_key = sample.groupBy(*keys).agg((count("*") / fraction).alias("count"))
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = rows_per_key.filter(col("count") >= hot_key_rows)
    hottest_keys = hot_keys.orderBy(desc("count")).limit(
        _SALTED_KEYS_PER_TASK * num_salts
    )
    hot_hashes = [
        key_hash for (key_hash,) in hottest_keys.select(xxhash64(*keys)).collect()
    ]
    if not hot_hashes and how == "inner":
        return rows.join(lookup, keys)

    is_hot = xxhash64(*keys).isin(hot_hashes) | isnull(keys[0])
    salted = rows.withColumn(
        "_salt", when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    )
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
