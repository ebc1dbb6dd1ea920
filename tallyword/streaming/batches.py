"""Helpers for starting streaming queries that process each micro-batch with a callback."""

from collections.abc import Callable, Iterator, Mapping
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyword.session import temporary_settings
from tallyword.sources import storage
from tallyword.sources.table import STREAM_BATCH
from tallyword.sources.workspace import WorkingData

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, keeping the first occurrence of each row.

    Unlike an aggregation, streaming deduplication shuffles every row, so all duplicates of a row go to one task.
    To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def rocksdb_state_settings(
    spark: SparkSession, num_state_stores: int | None = None
) -> dict[str, object]:
    """Return RocksDB settings that let a new query's state exceed memory. They are fixed when the query first starts.

    State is partitioned across `num_state_stores` stores. This defaults to the session's shuffle partition count,
    or to one store per core if that is unset.
    """
    partitions_key = "spark.sql.shuffle.partitions"
    return {
        partitions_key: num_state_stores
        or spark.conf.get(partitions_key, None)
        or spark.sparkContext.defaultParallelism,
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
    }


def start_batches(
    stream: DataFrame,
    checkpoint_dir: str,
    write_batch: Callable[[DataFrame, str], None],
    every: timedelta | None,
    settings: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Start a query that calls `write_batch(batch_df, load_id)` for each micro-batch.

    `every` is the trigger interval. If it is None, process all available data and block until the query finishes.
    If no batch has ever been committed by then, write an empty one so that the output tables exist.

    The query runs in update mode, so for an aggregation each batch contains only the changed groups. `settings` apply
    to this query only. Intermediate data materialized by `write_batch` is deleted after each batch, so it does not
    accumulate over the life of the stream.
    """

    def run_batch(batch_df: DataFrame, load_id: str) -> None:
        with WorkingData():
            write_batch(batch_df, load_id)

    spark = stream.sparkSession
    trigger = (
        {"processingTime": f"{every.total_seconds():f} seconds"}
        if every
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: run_batch(df, f"{STREAM_BATCH}{batch_id}")
    )
    with temporary_settings(spark, settings or {}):
        query = writer.trigger(**trigger).start(
            outputMode="update", checkpointLocation=checkpoint_dir
        )
    if every:
        return query
    query.awaitTermination()
    if not storage.last_match(spark, f"{checkpoint_dir}/commits/*"):
        run_batch(spark.createDataFrame([], stream.schema), "nothing yet")
    return query
