"""Tests for rerunning jobs on the same output directory after the input changes. Rows defined here are synthetic."""

import os
from datetime import date
from decimal import Decimal
from functools import partial
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tallyword.models.embedding import HashingEmbedder
from tallyword.plans.corpus import books, texts
from tallyword.plans.restaurant import loads
from tallyword.plans.support import translation
from tallyword.sources.inputs import INPUT_COLUMNS, read_input
from tallyword.sources.table import Table
from tallyword.streaming import sales
from tests.helpers import arrow_table, collect_sorted, stage, write_inputs

NEXT_DAY = partial(loads.recent_orders_append, as_of=date(2025, 1, 21))


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def embedder(tmp_path):
    """Return an embedder that records its inputs to files. The class is local, so it is pickled to workers by value."""
    record_dir = tmp_path / "embedded"
    record_dir.mkdir()

    class RecordingEmbedder(HashingEmbedder):
        def __call__(self, batch):
            for text in batch:
                (record_dir / uuid4().hex).write_text(text)
            return super().__call__(batch)

        def texts(self):
            return sorted(file.read_text() for file in record_dir.iterdir())

    return RecordingEmbedder()


def assert_tables_match_input(spark, data_dir, out_dir):
    for table_name, input_name in ("orders", "pos_orders"), (
        "order_items",
        "order_items",
    ):
        assert collect_sorted(
            Table(spark, f"{out_dir}/{table_name}").read()
        ) == collect_sorted(read_input(spark, data_dir, input_name))


@pytest.mark.parametrize(
    "first, second",
    [
        (loads.recent_orders_append, NEXT_DAY),
        (loads.restaurant_fact_load, loads.recent_orders_append),
        (loads.recent_orders_append, loads.restaurant_fact_load),
        (loads.restaurant_fact_load, loads.restaurant_fact_load),
    ],
)
def test_reload_from_equivalent_path_adds_no_duplicates(
    spark, tiny_data, out_dir, first, second
):
    first(spark, tiny_data, out_dir)
    second(spark, f"file://{os.path.abspath(tiny_data)}//", out_dir)
    assert_tables_match_input(spark, tiny_data, out_dir)


@pytest.mark.parametrize("job", [loads.restaurant_fact_load, NEXT_DAY])
def test_loads_new_and_overwritten_input_files(spark, tmp_path, out_dir, job):
    data_dir = write_inputs(
        tmp_path, order_items=[], employee_schedules=[], customer_reviews=[]
    )
    (tmp_path / "pos_orders.parquet").mkdir()
    for file_name, order_ids in ("a", "11"), ("b", "12"), ("a", "113"):
        orders = [
            {"order_id": order_id, "order_date": date(2024, 10, 1)}
            for order_id in order_ids
        ]
        pq.write_table(
            arrow_table(INPUT_COLUMNS["pos_orders"], orders),
            tmp_path / "pos_orders.parquet" / file_name,
        )
        job(spark, data_dir, out_dir)
        assert_tables_match_input(spark, data_dir, out_dir)


def test_append_interrupted_after_history_load_resumes_next_day(
    spark, tiny_data, out_dir, monkeypatch
):
    original_commit = Table._commit

    def fail_after_first_commit(table, *args):
        if table.exists():
            raise InterruptedError
        original_commit(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_commit", fail_after_first_commit)
        loads.recent_orders_append(spark, tiny_data, out_dir)
    NEXT_DAY(spark, tiny_data, out_dir)
    assert_tables_match_input(spark, tiny_data, out_dir)


def test_only_new_and_changed_documents_are_embedded(
    spark, tmp_path, out_dir, embedder
):
    for documents in (
        {1: "owls", 2: "bees"},
        {1: "owls", 2: "bees", 3: "ants"},
        {2: "wasps", 3: "ants"},
    ):
        data_dir = write_inputs(
            tmp_path, documents=list(documents.items()), benchmark=[(1, "Wasps?")]
        )
        embedded_df = texts.embed_corpus(spark, data_dir, out_dir, embedder)
        assert collect_sorted(embedded_df.dropna(), "doc_id") == [
            (doc_id,) for doc_id in documents
        ]
    assert (
        texts.rag_text_answer(spark, data_dir, out_dir, embedder=embedder)
        .first()
        .hit_ids
        == "2,3"
    )
    assert embedder.texts() == ["Wasps?", "ants", "bees", "owls", "wasps"]


def test_rag_rerun_embeds_only_new_book_and_retrieves_it(
    spark, tmp_path, out_dir, embedder
):
    for files in {"books/a": "owls"}, {"books/a": "owls", "books/b": "bees"}:
        data_dir = write_inputs(
            tmp_path, stage_files=stage(files), lookups=[("q", "question", "Bees?")]
        )
        answer = books.rag_book_answer(
            spark, data_dir, out_dir, hits=1, embedder=embedder
        ).first()
    assert answer.sources == "books/b#0" and embedder.texts() == [
        "Bees?",
        "Bees?",
        "bees",
        "owls",
    ]


def test_corpus_sync_applies_file_changes_and_recovers_from_interruption(
    spark, tmp_path, out_dir, embedder, monkeypatch
):
    def sync(**files):
        source_dir = tmp_path / uuid4().hex
        source_dir.mkdir()
        for name, text in files.items():
            (source_dir / name).write_text(text)
            os.utime(source_dir / name, (1_000, 1_000))
        return collect_sorted(
            books.sync_books(spark, str(source_dir), out_dir, embedder=embedder),
            "chunk_text",
            "parsed_in_run",
        )

    def raise_interrupted(*_):
        raise InterruptedError

    assert sync(kept="owls", changed="draft\fants", gone="moths") == [
        (text, 1) for text in embedder.texts()
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(books.BookCorpus, "catch_up", raise_interrupted)
        sync(kept="owls", changed="wasps", new="bees")
    assert books.BookCorpus(spark, out_dir).chunks.read().count() == 4
    for _ in range(2):
        assert sync(kept="owls", changed="wasps", new="bees") == [
            ("bees", 2),
            ("owls", 1),
            ("wasps", 2),
        ]
    assert embedder.texts() == ["ants", "bees", "draft", "moths", "owls", "wasps"]


def test_only_new_and_changed_calls_are_enriched(spark, tmp_path, out_dir):
    def enrich(transcripts, english_term, sentiment_score):
        calls = [
            {"call_id": call_id, "transcript": text}
            for call_id, text in transcripts.items()
        ]
        data_dir = write_inputs(
            tmp_path,
            call_transcripts=calls,
            lookups=[("1", "glossary", "gut", english_term, "de")],
        )
        translation.translate_transcripts(spark, data_dir, out_dir)
        enriched_df = translation.enrich_transcripts(
            spark, data_dir, out_dir, sentiment=lambda _: lit(sentiment_score)
        )
        return collect_sorted(enriched_df, "call_id", "en_call_summary", "sentiment")

    assert enrich({1: "gut", 2: "hm"}, "good", 0.1) == [
        (1, "good", 0.1),
        (2, "hm", 0.1),
    ]
    assert enrich({1: "gut", 2: "so gut", 3: "gut"}, "fine", 0.2) == [
        (1, "good", 0.1),
        (2, "so fine", 0.2),
        (3, "fine", 0.2),
    ]


def test_backfill_rerun_ingests_new_orders(spark, tmp_path, out_dir):
    order = {"order_id": "a", "status": "Completed", "total_amount": Decimal(5)}
    for orders in [order], [order, order, {**order, "order_id": "b"}]:
        revenue_df = sales.daily_revenue_stream(
            spark, write_inputs(tmp_path, pos_orders=orders), out_dir, waves=1
        )
    assert collect_sorted(revenue_df, "num_orders", "daily_revenue") == [(2, 15)]


def test_document_update_and_delete_rewrite_only_affected_files(
    spark, small_data, tmp_path
):
    def get_output_bytes():
        return sum(
            file.stat().st_size for file in (tmp_path / "out").rglob("*.parquet")
        )

    documents = collect_sorted(read_input(spark, small_data, "documents"))
    table = Table(spark, f"{tmp_path}/out/documents")
    texts.embed_corpus(
        spark, write_inputs(tmp_path, documents=documents), f"{tmp_path}/out"
    )
    bytes_before = get_output_bytes()
    table.rewrite(lambda df: df.repartition(20, "doc_id"))
    files_before = set(table.read().inputFiles())
    table_bytes = get_output_bytes() - bytes_before
    bytes_before = get_output_bytes()

    updated_documents = [(documents[0][0], "Changed twice"), *documents[2:]]
    embedded_df = texts.embed_corpus(
        spark, write_inputs(tmp_path, documents=updated_documents), f"{tmp_path}/out"
    )
    assert (
        len(files_before - set(table.read().inputFiles())) <= 2
        and get_output_bytes() - bytes_before < 0.15 * table_bytes
    )
    assert collect_sorted(embedded_df) == collect_sorted(
        texts.embed_corpus(spark, str(tmp_path))
    )
