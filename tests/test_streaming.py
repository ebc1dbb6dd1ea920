"""Tests for streaming jobs under mid-batch failures, restarts and late-arriving data."""

import os
import time
from datetime import date, timedelta
from decimal import Decimal
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyword.plans.corpus.books import rag_book_answer
from tallyword.plans.listings.catalogue import listing_index
from tallyword.sources.inputs import INPUT_COLUMNS
from tallyword.sources.table import Table
from tallyword.streaming import arrivals, ingest, sales, search
from tests.helpers import arrow_table, assert_matches_statement, make_df, collect_sorted


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def crash_and_restart(monkeypatch):
    """Return a function that crashes a stream just before or after a commit to the given table, then restarts it."""

    def run(start_stream, table_name, moment="after"):
        original_commit = Table._commit

        def failing_commit(table, *args):
            should_fail = table.path.endswith(table_name)
            if moment == "after" or not should_fail:
                original_commit(table, *args)
            if should_fail:
                raise InterruptedError("died on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="died on purpose"
        ):
            patch.setattr(Table, "_commit", failing_commit)
            start_stream()
        start_stream()

    return run


def deliver(folder, input_name, rows):
    folder.mkdir(exist_ok=True)
    pq.write_table(arrow_table(INPUT_COLUMNS[input_name], rows), folder / ".arriving")
    (folder / ".arriving").rename(folder / f"{uuid4().hex}.parquet")


def order(order_id, order_date, total=1):
    base_fields = {"order_id": order_id, "location_id": "A", "order_date": order_date}
    return {**base_fields, "total_amount": Decimal(total), "status": "Completed"}


def line(order_id, total):
    return {
        "order_id": order_id,
        "quantity": 1,
        "unit_cost": Decimal(1),
        "line_total": Decimal(total),
    }


@pytest.mark.parametrize("moment", ["before", "after"])
def test_daily_revenue_counts_late_and_replayed_orders_once(
    spark, inbox, out_dir, crash_and_restart, moment
):
    def start_stream():
        return sales.start_daily_revenue(spark, str(inbox), out_dir)

    today = date(2025, 1, 20)
    old_date = date(2020, 1, 1)
    deliver(
        inbox,
        "pos_orders",
        [order("a", today, 10), order("u", None), order("b", date(2025, 1, 19))],
    )
    start_stream()
    deliver(
        inbox,
        "pos_orders",
        [order("a", today, 20), order("late", old_date), order("v", None)],
    )
    crash_and_restart(start_stream, "daily_revenue", moment)
    deliver(inbox, "pos_orders", [order("late", old_date, 0), order("v", None, 0)])
    start_stream()
    revenue_df = Table(spark, f"{out_dir}/daily_revenue").read()
    revenue = collect_sorted(
        revenue_df, "transaction_date", "num_orders", "daily_revenue"
    )
    assert revenue == [
        (old_date, 1, 1),
        (date(2025, 1, 19), 1, 1),
        (today, 1, 30),
        (None, 2, 2),
    ]


@pytest.mark.parametrize("dies_after", ["food_cost_ledger", "food_cost"])
def test_food_cost_joins_orders_and_lines_in_any_arrival_order(
    spark, inbox, out_dir, crash_and_restart, dies_after
):
    def start_stream():
        return sales.start_food_cost(
            spark, str(inbox / "orders"), str(inbox / "lines"), out_dir
        )

    may, june = date(2024, 5, 1), date(2024, 6, 1)
    deliver(
        inbox / "orders", "pos_orders", [order("order first", may), order("both", june)]
    )
    deliver(inbox / "lines", "order_items", [line("line first", 100), line("both", 10)])
    start_stream()
    deliver(
        inbox / "orders", "pos_orders", [order("line first", None), order("both", june)]
    )
    deliver(
        inbox / "lines",
        "order_items",
        [line("order first", 4), line("both", 1), line("never", 7)],
    )
    crash_and_restart(start_stream, dies_after)
    costs = collect_sorted(
        Table(spark, f"{out_dir}/food_cost").read(),
        "month",
        "total_revenue",
        "total_cogs",
    )
    assert costs == [(may, 4, 1), (june, 22, 4), (None, 100, 1)]


def test_invoices_are_ingested_once_regardless_of_modification_time(
    spark, inbox, out_dir, crash_and_restart
):
    def start_stream():
        return ingest.start_invoice_ingest(spark, str(inbox), out_dir)

    (inbox / "new.txt").write_text("Invoice No: 1")
    os.utime(inbox / "new.txt", (5 * 10**9, 5 * 10**9))
    start_stream()
    (inbox / "new.txt").write_text("Invoice No: overwritten")
    (inbox / "very old.txt").write_text("Invoice No: 2")
    os.utime(inbox / "very old.txt", (1, 1))
    crash_and_restart(start_stream, "invoices")
    invoices_df = Table(spark, f"{out_dir}/invoices").read()
    assert collect_sorted(invoices_df, "file_name", "invoice_number") == [
        ("new.txt", "1"),
        ("very old.txt", "2"),
    ]


def test_running_stream_ingests_files_without_per_file_checkpoint_entries(
    spark, inbox, out_dir, tmp_path
):
    invoices = Table(spark, f"{out_dir}/invoices")
    deadline = time.monotonic() + 120
    (inbox / "early.txt").write_text("Invoice No: 1")
    query = ingest.start_invoice_ingest(
        spark, str(inbox), out_dir, every=timedelta(seconds=1)
    )
    try:
        (inbox / "late.txt").write_text("Invoice No: 2")
        while (
            not (invoices.exists() and invoices.read().count() >= 2)
            and time.monotonic() < deadline
        ):
            query.awaitTermination(1)
    finally:
        query.stop()
    assert collect_sorted(invoices.read(), "file_name", "invoice_number") == [
        ("early.txt", "1"),
        ("late.txt", "2"),
    ]
    source_logs = [
        log.read_text()
        for log in tmp_path.glob("out/invoices_progress/sources/0/[0-9]*")
    ]
    assert source_logs and not any(".txt" in log_text for log_text in source_logs)


def test_resuming_from_spark_file_source_does_not_reingest_files(
    spark, inbox, out_dir, monkeypatch
):
    (inbox / "early.txt").write_text("Invoice No: 1")
    with monkeypatch.context() as patch:
        patch.setattr(arrivals, "tasks_can_walk", lambda *_: False)
        ingest.start_invoice_ingest(spark, str(inbox), out_dir)
    (inbox / "late.txt").write_text("Invoice No: 2")
    ingest.start_invoice_ingest(spark, str(inbox), out_dir)
    assert collect_sorted(Table(spark, f"{out_dir}/invoices").read(), "file_name") == [
        ("early.txt",),
        ("late.txt",),
    ]


def test_ticket_file_replay_is_idempotent(spark, inbox, out_dir, crash_and_restart):
    (inbox / "a.csv").write_text("header\n1,,,,help,Email\n2,,,,help,Email\nshort\n")
    (inbox / "notes.txt").write_text("header\nnot a ticket\n")
    crash_and_restart(
        lambda: ingest.start_ticket_ingest(spark, str(inbox), out_dir),
        "support_tickets",
    )
    dfs = [
        Table(spark, f"{out_dir}/{name}").read()
        for name in ("support_tickets", "support_tickets_quarantine")
    ]
    assert [df.count() for df in dfs] == [2, 1]
    assert collect_sorted(Table(spark, f"{out_dir}/load_history").read()) == [
        ("a.csv", 2, 1)
    ]


def test_load_history_matches_sql_statement(spark, any_data):
    assert_matches_statement(
        ingest.ticket_stream_ingest(spark, any_data), "ticket_load_history", any_data
    )


def test_book_is_retrievable_immediately_after_ingestion(
    spark, inbox, out_dir, crash_and_restart
):
    def start_stream():
        return ingest.start_book_ingest(spark, str(inbox), out_dir)

    (inbox / "owls.txt").write_text("Owls hunt at night.")
    start_stream()
    (inbox / "bees.txt").write_text("\fBees make honey.")
    crash_and_restart(start_stream, "book_chunks")
    questions_df = make_df(
        spark, "question_id string, question string", [("1", "honey")]
    )
    assert (
        rag_book_answer(spark, "no inputs here", out_dir, questions_df).first().sources
        == "bees.txt#1;owls.txt#0"
    )


def test_index_applies_change_feed_while_query_runs(spark, inbox, out_dir):
    query = search.start_index_refresh(
        spark, str(inbox), out_dir, target_lag=timedelta(seconds=1)
    )
    try:
        for change_id, summary in enumerate(["barn", "loft"]):
            texts = {"summary": summary, "description": "", "space": ""}
            deliver(
                inbox,
                "listing_changes",
                [
                    {
                        "change_id": change_id,
                        "listing_id": 1,
                        "is_deleted": False,
                        **texts,
                    }
                ],
            )
            query.processAllAvailable()
            terms = {
                term
                for (term,) in collect_sorted(
                    listing_index(spark, out_dir).postings(), "term"
                )
            }
            assert terms == {summary, "summary", "description", "space"}
    finally:
        query.stop()


@pytest.mark.parametrize(
    "job", [sales.daily_revenue_stream, ingest.invoice_stream_ingest]
)
def test_backfill_is_idempotent(spark, tiny_data, out_dir, job):
    first_result = collect_sorted(job(spark, tiny_data, out_dir, waves=2))
    assert (
        first_result
        and collect_sorted(job(spark, tiny_data, out_dir, waves=2)) == first_result
    )
