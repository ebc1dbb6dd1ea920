"""What a Python worker holds at once stays small, however many rows its task has."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

from tallyword.functions.vectors import pack_vectors, to_list_array, l2_normalize
from tallyword.models.embedding import HASHING_EMBEDDER
from tallyword.operators import coded_index, retrieval
from tallyword.operators.product_codes import ProductQuantizer
from tallyword.plans.corpus.books import sync_books
from tallyword.session import temporary_settings
from tallyword.sources.table import Table


@pytest.fixture
def largest_batch(monkeypatch):
    """Stub embedding to emit each batch's row count and byte size in one task. Return a reader for a table's maxima."""

    def measure_batch(texts):
        return to_list_array(
            np.full((len(texts), 2), [len(texts), texts.nbytes], np.float32)
        )

    monkeypatch.setattr(retrieval, "spread", lambda df: df.coalesce(1))
    monkeypatch.setattr(
        retrieval, "embedding_udf", lambda *_: arrow_udf(measure_batch, "array<float>")
    )
    return (
        lambda table: table.read()
        .selectExpr("max(embedding[0]) AS rows", "max(embedding[1]) AS bytes")
        .first()
    )


def test_add_embeddings_limits_rows_per_batch(spark, tmp_path, largest_batch):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(12_000).selectExpr("concat('page ', id) AS text"))
    retrieval.add_embeddings(table, "text", HASHING_EMBEDDER)
    assert largest_batch(table).rows <= 2_048 and table.read().count() == 12_000


def test_embedding_long_documents_limits_bytes_per_batch(
    spark, tmp_path, largest_batch
):
    table = Table(spark, str(tmp_path))
    documents_df = spark.range(600).selectExpr("repeat(id || ' ', 10000) AS text")
    retrieval.append_embedded(table, documents_df, "text", HASHING_EMBEDDER)
    assert largest_batch(table).bytes < 5 << 20 and table.read().count() == 600


def test_incremental_sync_limits_rows_per_embedding_batch(
    spark, tmp_path, largest_batch
):
    (tmp_path / "books").mkdir()
    for file_name, num_pages in ("first.txt", 1), ("later.txt", 12_000):
        (tmp_path / "books" / file_name).write_text(
            "\f".join(f"page {i}" for i in range(num_pages))
        )
        sync_books(spark, f"{tmp_path}/books", f"{tmp_path}/out")
    chunks = Table(spark, f"{tmp_path}/out/book_chunks")
    assert largest_batch(chunks).rows <= 2_048 and chunks.read().count() == 12_001


def test_full_tile_scan_peak_memory_is_under_twice_query_size():
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(10_000, 768)))
    quantizer = ProductQuantizer.fit(vectors[:200])
    keys = np.arange(len(vectors))
    assignments = pa.table(
        {
            "parts": to_list_array(keys[:, None] % 20),
            "group": pa.nulls(len(keys), pa.int32()),
        }
    )
    queries = assignments.append_column("_question", [keys]).append_column(
        "embedding", pack_vectors(vectors)
    )
    codes = [code.tobytes() for code in quantizer.encode(vectors[:200])]
    index_entries = (
        assignments[:200]
        .append_column("_row", [keys[:200]])
        .append_column("code", [codes])
    )
    tracemalloc.start()
    try:
        matches = coded_index._scan_codes(quantizer, 768, 1, queries, index_entries)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(matches) == len(queries) and matches["_row"][:200].to_pylist() == list(
        range(200)
    )
    assert peak_bytes < 2 * queries["embedding"].nbytes


def test_temporary_settings_are_restored_when_contexts_exit_out_of_order(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    original, first_ctx, second_ctx = spark.conf.get(key), *(
        temporary_settings(spark, {key: size}) for size in (5, 7)
    )
    first_ctx.__enter__()
    with second_ctx:
        first_ctx.__exit__(None, None, None)
        assert spark.conf.get(key) == "7"
    assert spark.conf.get(key) == original
