"""Keep the listing search index in sync with the change feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyword.plans.listings.catalogue import listing_index, to_index_changes
from tallyword.sources.files import watch_rows
from tallyword.sources.inputs import INPUT_COLUMNS, read_input
from tallyword.sources.workspace import new_folder
from tallyword.streaming.batches import start_batches
from tallyword.streaming.replay import WAVES, deliver_rows


def start_index_refresh(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    target_lag: timedelta | None = timedelta(hours=1),
) -> StreamingQuery:
    """Apply the changes in `inbox` to the index in `out_dir`, aiming for a lag of at most `target_lag`.

    The trigger interval is half of `target_lag`, which leaves the other half for processing a batch. If `target_lag`
    is None, the query applies all available changes and stops.

    Compaction never blocks a batch: it runs only before the stream starts, if due, so restart long-running streams
    periodically. To compact on demand, stop the stream and run `search_index_compaction`.
    """
    index = listing_index(spark, out_dir)
    index.compact_if_due()
    changes_df = to_index_changes(
        watch_rows(spark, inbox, INPUT_COLUMNS["listing_changes"])
    )
    return start_batches(
        changes_df,
        f"{out_dir}/search_index_progress",
        index.update,
        target_lag and target_lag / 2,
    )


def search_index_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, waves: int = WAVES
) -> DataFrame:
    """Replay the change feed as a stream, and return the stored index with one row per term and active listing."""
    out_dir = out_dir or new_folder(spark, "listings")
    for _ in deliver_rows(
        read_input(spark, data_dir, "listing_changes"), f"{out_dir}/inbox", waves
    ):
        start_index_refresh(spark, f"{out_dir}/inbox", out_dir, target_lag=None)
    document_frequency = col("documents_with_term").alias("listings_with_term")
    postings_df = listing_index(spark, out_dir).postings("room_type")
    return postings_df.select(
        "term", "listing_id", "term_count", document_frequency, "change_id", "room_type"
    )
