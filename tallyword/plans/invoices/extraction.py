"""Extract invoice files into tables and reconcile them with recorded purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    col,
    count,
    from_json,
    length,
    lit,
    lower,
    size,
    to_json,
    when,
)

from tallyword.functions.columns import expand_struct
from tallyword.functions.dates import month_start
from tallyword.functions.numbers import MONEY_TYPE, money_sum, zero_if_null
from tallyword.functions.parsing import decode_utf8
from tallyword.kpi.costs import filter_purchases
from tallyword.models.invoice_fields import InvoiceExtractor, labelled_fields
from tallyword.operators.numbering import append_with_ids
from tallyword.sources.files import read_files, staged_files, unpack_stage
from tallyword.sources.restaurant import read_restaurant
from tallyword.sources.spec import TableSpec
from tallyword.sources.table import Table
from tallyword.sources.workspace import new_folder

INVOICES = "invoices/"
HEADER_FIELDS = ("invoice_number", "invoice_date", "total_amount", "vendor_name")

_ALL_FIELDS = """invoice_number string, vendor_name string, invoice_date date, due_date date, bill_to string,
    ship_to string, total_amount decimal(10,2),
    line_items array<struct<description: string, quantity: bigint, unit_price: decimal(10,2), amount: decimal(10,2)>>"""

# raw_data holds the extractor output as JSON. The table also has an auto-increment invoice_id.
RAW_INVOICES = TableSpec(
    "invoices_raw",
    "file_name string, upload_date timestamp_ntz, file_text string, raw_data string",
    defaults={"upload_date": "localtimestamp()"},
)
STRUCTURED_INVOICES = TableSpec(
    "invoices_structured",
    f"file_name string, invoice_id bigint, {_ALL_FIELDS}, processed_date timestamp_ntz",
    defaults={"processed_date": "localtimestamp()"},
)


def invoice_headers(
    files: DataFrame, extractor: InvoiceExtractor = labelled_fields, version: int = 1
) -> DataFrame:
    """Return each file's name, invoice number, date, total and vendor. Unreadable files are kept with null fields."""
    fields = expand_struct(extractor(col("content"), version))
    return files.select(col("relative_path").alias("file_name"), fields).select(
        "file_name", *HEADER_FIELDS
    )


def extract_invoices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    extractor: InvoiceExtractor = labelled_fields,
    version: int = 1,
) -> DataFrame:
    """Overwrite the `invoices_extracted` table with one row per non-empty file in the invoice directory."""
    headers = invoice_headers(
        read_files(spark, unpack_stage(spark, data_dir, INVOICES)), extractor, version
    )
    # Object stores reset the modification time on copy, so read the original timestamps from the input.
    mtimes = staged_files(spark, data_dir, INVOICES).select(
        col("relative_path").alias("file_name"), "last_modified"
    )
    table = Table(
        spark, f"{out_dir or new_folder(spark, 'invoices')}/invoices_extracted"
    )
    return table.replace(headers.join(mtimes, "file_name"))


def invoices_structured_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    extractor: InvoiceExtractor = labelled_fields,
    version: int = 2,
) -> DataFrame:
    """Append new files to the raw invoice table with generated IDs, then rebuild the structured table from it."""
    out_dir = out_dir or new_folder(spark, "invoices")
    raw, structured = (
        Table(spark, f"{out_dir}/{spec.name}")
        for spec in (RAW_INVOICES, STRUCTURED_INVOICES)
    )

    files = staged_files(spark, data_dir, INVOICES).filter(length("content") > 0)
    files = files.withColumnRenamed("relative_path", "file_name")
    if raw.exists():
        files = files.join(raw.read(), "file_name", "left_anti")
    content = col("content")
    new_rows = files.select(
        "file_name",
        decode_utf8(content).alias("file_text"),
        to_json(extractor(content, version)).alias("raw_data"),
    )
    append_with_ids(raw, RAW_INVOICES.conform(new_rows), "invoice_id")

    fields = from_json("raw_data", _ALL_FIELDS)
    structured.create(STRUCTURED_INVOICES.schema)
    parsed = (
        raw.read()
        .withColumn("fields", fields)
        .select("file_name", "invoice_id", "fields.*")
    )
    structured.append(STRUCTURED_INVOICES.conform(parsed))

    amounts = array_compact("line_items.amount")
    total = aggregate(
        amounts, lit(0).cast(MONEY_TYPE), lambda acc, amount: acc + amount
    )
    line_stats = {
        "line_count": zero_if_null(array_size("line_items")),
        "line_sum": when(size(amounts) > 0, total),
    }
    return (
        structured.read().withColumns(line_stats).drop("line_items", "processed_date")
    )


def invoice_vendor_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare invoiced amounts with recorded inventory purchases by vendor and month, after deduplicating invoices."""
    invoiced = (
        invoice_headers(staged_files(spark, data_dir, INVOICES))
        .dropna(subset=["vendor_name", "invoice_date"])
        .select(*HEADER_FIELDS)
        .distinct()
        .groupBy(
            lower("vendor_name").alias("vendor"),
            month_start("invoice_date").alias("month"),
        )
        .agg(
            count("*").alias("invoice_count"),
            zero_if_null(money_sum("total_amount")).alias("invoiced_amount"),
        )
    )
    purchased = (
        filter_purchases(read_restaurant(spark, data_dir, "inventory_transactions"))
        .groupBy(lower("supplier_name").alias("vendor"), "month")
        .agg(money_sum("total_cost").alias("purchased_amount"))
    )
    return (
        invoiced.join(purchased, ["vendor", "month"], "left")
        .withColumn("purchased_amount", zero_if_null("purchased_amount"))
        .withColumn("difference", col("invoiced_amount") - col("purchased_amount"))
    )
