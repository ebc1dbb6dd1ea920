"""Cluster utilisation helpers: partition sizing, caching and running independent jobs concurrently."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession

from tallyword.session import temporary_settings

# Target number of narrow rows for one task to group, sort or hash.
TASK_ROWS = 1_000_000

_MIN_BYTES_PER_TASK = 32 << 10

T = TypeVar("T")


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows` without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the auto-broadcast join threshold."""
    return estimated_bytes(rows) <= broadcast_threshold(rows.sparkSession)


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def spread(rows: DataFrame, bytes_per_core: int = 64 << 20) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    An input with few Parquet row groups would use only a few cores. An input with at least `bytes_per_core` per core
    is assumed to be read with full parallelism, so it is not shuffled.
    """
    size_bytes = estimated_bytes(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if not _MIN_BYTES_PER_TASK < size_bytes < num_cores * bytes_per_core:
        return rows
    return rows.repartition(min(num_cores, math.ceil(size_bytes / _MIN_BYTES_PER_TASK)))


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the number of tasks by counting `rows`, since compressed size is a poor proxy for memory use."""
    return math.ceil(rows.count() / TASK_ROWS)


def target_parallelism(spark: SparkSession, tasks: int) -> AbstractContextManager:
    """Return a context manager that splits large scans and shuffles into about `tasks` partitions or more."""
    if tasks <= 1:
        return nullcontext()
    settings = {
        "spark.sql.files.minPartitionNum": max(
            tasks, spark.sparkContext.defaultParallelism
        ),
        "spark.sql.shuffle.partitions": max(
            tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    }
    return temporary_settings(spark, settings)


def in_groups(rows: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` with a fixed partition count, so AQE does not coalesce small but compute-heavy partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    ).groupBy(*keys)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
