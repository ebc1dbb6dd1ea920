"""Tests that a small incremental batch reads and writes only a few files of a large state table."""

from dataclasses import replace
from datetime import date

import pytest

from tallyword.plans.listings import catalogue
from tallyword.sources.keyed_log import KeyedLog
from tallyword.sources.table import Table
from tallyword.streaming import sales
from tests.helpers import collect_sorted
from tests.test_search import make_change, feed
from tests.test_streaming import deliver, line, order

KEYS, BUCKET_BYTES = 5_000, 1_500


@pytest.fixture
def cost_of(tmp_path, monkeypatch):
    """Return a function that runs an action and measures its file I/O.

    The function returns the counts of files read by key lookups, files written, and all files in the looked-up table.
    """
    original_rows_for = KeyedLog.rows_for
    files_read = []
    table_files = []

    def spy_rows_for(log, batch):
        df = original_rows_for(log, batch)
        files_read.extend(df.inputFiles())
        table_files.extend(log.table.read().inputFiles())
        return df

    def measure_io(action):
        monkeypatch.setattr(KeyedLog, "rows_for", spy_rows_for)
        files_before = set((tmp_path / "out").rglob("*.parquet"))
        action()
        return (
            len(files_read),
            len(set((tmp_path / "out").rglob("*.parquet")) - files_before),
            len(table_files),
        )

    return measure_io


def test_merging_two_changes_reads_at_most_two_buckets(spark, tmp_path, cost_of):
    listings = replace(
        catalogue.listing_log(spark, f"{tmp_path}/out"), bucket_bytes=BUCKET_BYTES
    )
    catalogue.merge_changes(
        listings, feed(spark, [make_change(key, key, "old") for key in range(KEYS)])
    )
    listings.compact(catalogue.latest_versions(listings))

    batch = feed(spark, [make_change(KEYS, 7, "new"), make_change(0, 8, "late")])
    files_read, files_written, total_files = cost_of(
        lambda: catalogue.merge_changes(listings, batch)
    )
    assert files_read <= 2 and files_written == 1 and total_files > 20
    assert collect_sorted(
        catalogue.latest_versions(listings).filter("summary != 'old'"), "listing_id"
    ) == [(7,)]


def test_updating_one_listing_reads_one_index_bucket(spark, tmp_path, cost_of):
    index = replace(
        catalogue.listing_index(spark, f"{tmp_path}/out"), bucket_bytes=BUCKET_BYTES
    )
    index.rebuild(
        catalogue.to_index_changes(
            feed(spark, [make_change(key, key, "old") for key in range(KEYS)])
        )
    )
    index.compact()

    batch = catalogue.to_index_changes(feed(spark, [make_change(KEYS, 7, "new")]))
    files_read, files_written, total_files = cost_of(
        lambda: index.update(batch, "batch")
    )
    assert files_read == 1 and files_written == 2 and total_files > 20
    assert {("new", 1), ("old", KEYS - 1)} < set(
        collect_sorted(index.postings().groupBy("term").count())
    )


def test_late_order_line_reads_one_ledger_bucket(spark, tmp_path, cost_of):
    def run_food_cost_stream():
        sales.start_food_cost(
            spark, f"{tmp_path}/orders", f"{tmp_path}/lines", f"{tmp_path}/out"
        )

    deliver(
        tmp_path / "orders",
        "pos_orders",
        [order(str(key), date(2024, 5, 1)) for key in range(KEYS)],
    )
    deliver(
        tmp_path / "lines", "order_items", [line(str(key), 2) for key in range(KEYS)]
    )
    run_food_cost_stream()
    ledger = KeyedLog(
        Table(spark, f"{tmp_path}/out/food_cost_ledger"), "order_id", BUCKET_BYTES
    )
    ledger.compact(ledger.table.read())

    deliver(tmp_path / "lines", "order_items", [line("7", 1)])
    files_read, files_written, total_files = cost_of(run_food_cost_stream)
    assert files_read == 2 and files_written == 2 and total_files > 20
    assert collect_sorted(
        Table(spark, f"{tmp_path}/out/food_cost").read(), "total_revenue"
    ) == [(2 * KEYS + 1,)]


def test_compaction_interval_grows_with_state_to_batch_size_ratio(spark, tmp_path):
    def count_batches_until_compaction(n_rows):
        log = KeyedLog(Table(spark, f"{tmp_path}/{n_rows}"), "id", patience=0.5)
        log.table.append(spark.range(n_rows, numPartitions=1))
        log.compact(log.table.read())
        while not log.compaction_is_due():
            log.table.append(spark.range(1, numPartitions=1))
        return log.recent().count()

    assert count_batches_until_compaction(1) < count_batches_until_compaction(2_000)
