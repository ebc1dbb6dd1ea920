"""Tests for parsing books, invoices and JSON columns, using synthetic malformed text and scans."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tallyword.models.pages import python_extractor
from tallyword.plans.corpus import books, texts
from tallyword.plans.invoices import extraction, review
from tallyword.sources.table import Table
from tests.helpers import assert_matches_statement, collect_sorted, stage, write_inputs

SCAN = b"\x89\xff scan"
FILES = {
    "books/a.txt": "\f \fé🙂\r\n\f",
    "books/b.md": "# Title\r\n\r\nOne line,\nand the next.\n \nLast",
    "books/blank.txt": "\f",
    "books/empty.txt": "",
    "books/scan.tif": SCAN,
    "invoices/full.txt": (
        "INVOICE\r\n  FROM :  Acme: Foods \r\nDue Date: 02/29/2024\r\ndate: 2024-02-01\r\nInvoice No:A-1\r\n\r\n"
        "Item | Qty | Price | Amount\r\nLeek | 2 | $1.00 | $2.00\r\nLeek|-1|x|-$1.00\r\nFig | 1 | 1.00 | ?\r\n"
        "a | 1 | b | 1.00 | c\r\n\r\nSubtotal: $9.00\r\nAmount Due: -$1,001.00\r\nTotal: $5.00"
    ),
    "invoices/garbled.txt": "Vendor:\nVendor: Second\nInvoice Date: 2024-02-30\nTotal: 12.5\n\tInvoice No: tabbed\n",
    "invoices/scan.tif": SCAN,
    "invoices/empty.txt": "",
}


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("store"), stage_files=stage(FILES))


def test_empty_pages_are_counted_but_not_chunked(spark, store):
    assert collect_sorted(books.parse_documents(spark, store, name_filter="*.t*")) == [
        ("books/a.txt", True, 4, "", 5, "content,index"),
        ("books/blank.txt", True, 2, "", 0, "content,index"),
        ("books/scan.tif", False, None, None, None, None),
    ]
    chunks_df = books.page_chunks(spark, store).filter(col("doc_path") != "books/b.md")
    assert collect_sorted(chunks_df) == [
        ("books/a.txt", 1, " "),
        ("books/a.txt", 2, "é🙂\r\n"),
    ]


def test_extractor_error_flags_file_without_failing_job(spark, store):
    scan_extractor = python_extractor(
        lambda content: [content[content.index(b"scan") :].decode()]
    )
    parsed_df = books.parse_documents(spark, store, extractor=scan_extractor)
    assert collect_sorted(parsed_df.filter("parsed_ok"), "doc_path", "first_page") == [
        ("books/scan.tif", "scan")
    ]
    assert parsed_df.count() == 4


def test_pages_are_split_into_layout_blocks(spark, store):
    blocks_df = books.parse_text_layout(spark, store)
    assert collect_sorted(blocks_df.filter(col("doc_path").startswith("books/"))) == [
        ("books/a.txt", 2, 0, "paragraph", "é🙂"),
        ("books/b.md", 0, 0, "heading", "# Title"),
        ("books/b.md", 0, 1, "paragraph", "One line,\nand the next."),
        ("books/b.md", 0, 2, "paragraph", "Last"),
        ("books/blank.txt", None, None, "blank", None),
        ("books/empty.txt", None, None, "blank", None),
        ("books/scan.tif", None, None, "unreadable", None),
    ]
    invoice_df = blocks_df.filter(col("doc_path") == "invoices/full.txt")
    assert collect_sorted(invoice_df, "block_num", "block_type") == [
        (0, "fields"),
        (1, "table"),
        (2, "fields"),
    ]


def test_large_book_is_parsed_without_truncation(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        stage_files=stage({"books/long.txt": "# Title\n\nSome text.\f" * 100_000}),
    )
    block_counts_df = (
        books.parse_text_layout(spark, data_dir).groupBy("block_type").count()
    )
    assert collect_sorted(block_counts_df) == [
        ("heading", 100_000),
        ("paragraph", 100_000),
    ]


def test_ocr_extractor_is_applied_only_to_scans(spark, store):
    blocks_df = books.parse_text_layout(
        spark, store, python_extractor(lambda content: ["recognized"])
    )
    ocr_df = blocks_df.filter(col("block_text") == "recognized")
    assert collect_sorted(ocr_df, "doc_path") == [
        ("books/scan.tif",),
        ("invoices/scan.tif",),
    ]


def test_first_occurrence_of_invoice_field_is_used_even_if_invalid(spark, store):
    last_modified = datetime(2024, 5, 6, 7, 8, 9, 750_000)
    assert collect_sorted(extraction.extract_invoices(spark, store)) == [
        (
            "invoices/full.txt",
            "A-1",
            date(2024, 2, 1),
            Decimal("-1001.00"),
            "Acme: Foods",
            last_modified,
        ),
        ("invoices/garbled.txt", None, None, None, None, last_modified),
        ("invoices/scan.tif", None, None, None, None, last_modified),
    ]
    with pytest.raises(ValueError, match="version 9"):
        extraction.extract_invoices(spark, store, version=9)


def test_reloading_invoices_preserves_ids_and_line_item_order(spark, store, tmp_path):
    first_run = collect_sorted(
        extraction.invoices_structured_load(spark, store, str(tmp_path)),
        "invoice_id",
        "file_name",
    )
    reloaded_df = extraction.invoices_structured_load(spark, store, str(tmp_path))
    assert_matches_statement(reloaded_df, "invoice_details", store)

    raw_df, structured_df = (
        Table(spark, f"{tmp_path}/invoices_{name}").read()
        for name in ("raw", "structured")
    )
    assert [invoice_id for invoice_id, _ in first_run] == [1, 2, 3]
    assert (
        collect_sorted(raw_df, "invoice_id", "file_name")
        == collect_sorted(reloaded_df, "invoice_id", "file_name")
        == first_run
    )
    invoice = (
        structured_df.join(raw_df, "invoice_id")
        .filter(col("invoice_number") == "A-1")
        .first()
    )
    assert invoice.line_items == [
        ("Leek", 2, 1, 2),
        ("Leek", -1, None, -1),
        ("Fig", 1, 1, None),
    ]
    assert invoice.upload_date < invoice.processed_date


def test_invoice_review_queue_lists_each_validation_failure(spark, tmp_path):
    valid_invoice = "Vendor: Acme\nInvoice No: 1\nDate: 2024-02-01\nTotal: 5.00\nLeek | 1 | 4.00 | 4.00\n"
    files = {
        "invoices/a": valid_invoice,
        "invoices/b": valid_invoice.upper(),
        "invoices/c": "Total: 3.00\nDue Date: 2024-01-01\n" + valid_invoice,
        "invoices/d": "Vendor:\n" + valid_invoice,
        "invoices/e": SCAN,
    }
    assert collect_sorted(
        review.invoice_review_queue(
            spark, write_inputs(tmp_path, stage_files=stage(files))
        )
    ) == [
        ("invoices/b", "billed twice", "invoices/a"),
        ("invoices/c", "due before its date", "invoices/a"),
        ("invoices/c", "lines exceed the total", "invoices/a"),
        ("invoices/c", "number reused", "invoices/a"),
        ("invoices/d", "no vendor_name", None),
        ("invoices/e", "unreadable", None),
    ]


def test_json_profiles_count_keys_and_plain_integers(spark, tmp_path):
    valid = [
        '{"k": -7, "K": 1, "a.b": null, "ä": {"k": 2}}',
        '{"k": 1.0}',
        '{"k": "3"}',
        '{"k": 1e2}',
    ]
    valid += ['{"k": 1234567890}', '{"k": 999999999}', '{"k": true}', '{"k": [1]}']
    invalid = [None, "", "{", "[1]", "7", '{"k": 1, "k": 2}', '{"k": 1} x', '{"k": 01}']
    data_dir = write_inputs(
        tmp_path, events=[(0, None, props) for props in valid + invalid]
    )
    assert collect_sorted(texts.json_key_profile(spark, data_dir)) == [
        (None, "K", 1, 1, 1),
        (None, "a.b", 1, 0, None),
        (None, "k", 8, 2, 999_999_992),
        (None, "ä", 1, 0, None),
    ]
