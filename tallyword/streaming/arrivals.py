"""Streaming file ingestion that scales to inboxes with any number of files.

Spark's file source collects the full directory listing on the driver at every trigger. Here, tasks list the inbox and
new files are appended to a Parquet arrivals log. The stream reads that log, and tasks read the file contents.
"""

import logging
from collections.abc import Callable
from contextlib import suppress
from datetime import timedelta
from threading import Thread
from uuid import uuid4

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyword.sources import storage
from tallyword.sources.files import pack_small_files, watch_files, watch_rows
from tallyword.sources.listing import (
    LISTING_COLUMNS,
    listing_columns,
    tasks_can_walk,
    walk,
    with_content,
)
from tallyword.sources.workspace import WorkingData, materialize
from tallyword.streaming.batches import start_batches

logger = logging.getLogger(__name__)


def start_file_batches(
    spark: SparkSession,
    inbox: str,
    progress_dir: str,
    store: Callable[[DataFrame, str], None],
    every: timedelta | None,
    name_filter: str | None = None,
) -> StreamingQuery:
    """Stream the files under `inbox`, with their content, through `start_batches`.

    Each path is processed once, regardless of file age. The inbox is listed at startup, then polled at the interval
    `every`. Falls back to Spark's file source if only Spark can access the inbox, or if that source created the
    checkpoint, since only it knows which files the stream has already processed.
    """
    log_dir = f"{progress_dir}/arrivals"
    if not storage.exists(spark, log_dir):
        if storage.exists(spark, f"{progress_dir}/offsets") or not tasks_can_walk(
            spark, inbox
        ):
            files_df = watch_files(spark, inbox, name_filter)
            return start_batches(
                files_df,
                progress_dir,
                lambda batch_df, load_id: store(pack_small_files(batch_df), load_id),
                every,
            )
        storage.make_folder(spark, log_dir)

    def log_arrivals() -> None:
        with WorkingData():
            listing_df = walk(spark, inbox, name_filter).select(
                listing_columns(spark, inbox)
            )
            logged_df = spark.read.schema(LISTING_COLUMNS).parquet(
                log_dir, recursiveFileLookup=True
            )
            # Force a sort-merge join: paths compress so well that Spark would otherwise broadcast a million-row log.
            new_files_df = materialize(
                listing_df.join(logged_df.hint("merge"), "file_url", "anti"), "arrivals"
            )
            if not new_files_df.isEmpty():
                new_files_df.write.parquet(f"{log_dir}/{uuid4().hex}")

    log_arrivals()
    arrivals_df = watch_rows(spark, log_dir, LISTING_COLUMNS)
    query = start_batches(
        arrivals_df,
        progress_dir,
        lambda batch_df, load_id: store(with_content(batch_df), load_id),
        every,
    )
    if every:
        Thread(
            target=_poll_while_active, args=(query, log_arrivals, every), daemon=True
        ).start()
    return query


def _poll_while_active(
    query: StreamingQuery, log_arrivals: Callable[[], None], every: timedelta
) -> None:
    with suppress(StreamingQueryException):
        while not query.awaitTermination(max(every.total_seconds(), 0.001)):
            try:
                log_arrivals()
            except Exception:
                logger.exception(
                    "the inbox could not be listed; trying again in %s", every
                )
