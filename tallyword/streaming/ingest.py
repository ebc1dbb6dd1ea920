"""Streaming ingestion of invoice, ticket and book files. Each path is read once, even if it is overwritten."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, length
from pyspark.sql.streaming import StreamingQuery

from tallyword.functions.vectors import describe_embedding
from tallyword.models.embedding import HASHING_EMBEDDER, Embedder
from tallyword.models.invoice_fields import InvoiceExtractor, labelled_fields
from tallyword.models.pages import PageExtractor, form_feed_pages
from tallyword.operators.book_corpus import BookCorpus
from tallyword.operators.documents import chunk_pages, parse_files
from tallyword.operators.partitioning import cached, run_concurrently
from tallyword.operators.retrieval import append_embedded
from tallyword.plans.corpus.books import BOOKS
from tallyword.plans.invoices.extraction import INVOICES, invoice_headers
from tallyword.plans.support.loads import TICKET_RECORDS, TICKETS
from tallyword.sources.csv_files import accepted, parse_csv, rejected
from tallyword.sources.files import parallel_listing, staged_files
from tallyword.sources.table import Table
from tallyword.sources.workspace import new_folder
from tallyword.streaming.arrivals import start_file_batches
from tallyword.streaming.replay import WAVES, deliver_files


def start_invoice_ingest(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    every: timedelta | None = None,
    extractor: InvoiceExtractor = labelled_fields,
    version: int = 1,
) -> StreamingQuery:
    """Append the invoice number, date, total and vendor from each new file in `inbox` to the `invoices` table."""
    invoices_table = Table(spark, f"{out_dir}/invoices")

    def write_batch(files_df: DataFrame, load_id: str) -> None:
        invoices_table.append(invoice_headers(files_df, extractor, version), load_id)

    return start_file_batches(
        spark, inbox, f"{out_dir}/invoices_progress", write_batch, every
    )


def start_ticket_ingest(
    spark: SparkSession, inbox: str, out_dir: str, every: timedelta | None = None
) -> StreamingQuery:
    """Load each new CSV file in `inbox` into the ticket, quarantine and `load_history` tables."""
    name = TICKET_RECORDS.name
    transforms = {
        name: accepted,
        f"{name}_quarantine": rejected,
        "load_history": _load_history,
    }

    def write_batch(files_df: DataFrame, load_id: str) -> None:
        with cached(parse_csv(files_df, TICKET_RECORDS)) as records:
            append_tasks = [
                partial(
                    Table(spark, f"{out_dir}/{table_name}").append,
                    transform(records),
                    load_id,
                )
                for table_name, transform in transforms.items()
            ]
            run_concurrently(spark, append_tasks)

    return start_file_batches(
        spark, inbox, f"{out_dir}/{name}_progress", write_batch, every, "*.csv"
    )


def start_book_ingest(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    every: timedelta | None = None,
    extractor: PageExtractor = form_feed_pages,
    embedder: Embedder = HASHING_EMBEDDER,
) -> StreamingQuery:
    """Embed the pages of each new book in `inbox` and append them to the retrieval chunk table in `out_dir`."""
    chunks_table = BookCorpus(spark, out_dir).chunks

    def write_batch(files_df: DataFrame, load_id: str) -> None:
        pages_df = chunk_pages(parse_files(files_df, extractor))
        append_embedded(chunks_table, pages_df, "chunk_text", embedder, load_id)

    return start_file_batches(
        spark, inbox, f"{out_dir}/book_chunks_progress", write_batch, every
    )


def invoice_stream_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, waves: int = WAVES
) -> DataFrame:
    """Replay the staged invoices as a file stream and return the resulting invoice table."""
    out_dir = _replay(
        staged_files(spark, data_dir, INVOICES), start_invoice_ingest, out_dir, waves
    )
    return Table(spark, f"{out_dir}/invoices").read()


def ticket_stream_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, waves: int = WAVES
) -> DataFrame:
    """Replay the staged tickets as a file stream and return the loaded and rejected record counts per file."""
    out_dir = _replay(
        staged_files(spark, data_dir, TICKETS), start_ticket_ingest, out_dir, waves
    )
    return Table(spark, f"{out_dir}/load_history").read()


def book_chunks_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, waves: int = WAVES
) -> DataFrame:
    """Replay the staged books as a file stream and return a summary of each stored page and its embedding."""
    out_dir = _replay(
        staged_files(spark, data_dir, BOOKS), start_book_ingest, out_dir, waves
    )
    chunks_df = BookCorpus(spark, out_dir).chunks.read()
    return chunks_df.select(
        "doc_path",
        "page_num",
        length("chunk_text").alias("chunk_length"),
        *describe_embedding(),
    )


def _load_history(records: DataFrame) -> DataFrame:
    return records.groupBy("source_file").agg(
        count_if(isnull("reject_reason")).alias("rows_loaded"),
        count("reject_reason").alias("rows_rejected"),
    )


def _replay(
    files_df: DataFrame,
    start_query: Callable[..., StreamingQuery],
    out_dir: str | None,
    waves: int,
) -> str:
    spark = files_df.sparkSession
    out_dir = out_dir or new_folder(spark, "ingest")
    with parallel_listing(spark):
        for _ in deliver_files(files_df, f"{out_dir}/inbox", waves):
            start_query(spark, f"{out_dir}/inbox", out_dir)
    return out_dir
