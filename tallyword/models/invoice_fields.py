"""Invoice extractors: functions that map a binary content column and an extractor version to a struct of fields."""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    trim,
    when,
)

from tallyword.functions.columns import bind_once
from tallyword.functions.parsing import decode_utf8, parse_amount, parse_iso_or_us_date

InvoiceExtractor = Callable[[Column, int], Column]

# The labels vendors use for each invoice field.
FIELD_LABELS = {
    "invoice_number": ("Invoice Number", "Invoice No"),
    "invoice_date": ("Invoice Date", "Date"),
    "total_amount": ("Total", "Amount Due"),
    "vendor_name": ("Vendor", "From"),
    "due_date": ("Due Date",),
    "bill_to": ("Bill To",),
    "ship_to": ("Ship To",),
}
_FIELD_PARSERS = {
    "invoice_date": parse_iso_or_us_date,
    "due_date": parse_iso_or_us_date,
    "total_amount": parse_amount,
}
_FIELDS_BY_VERSION = {
    1: ("invoice_number", "invoice_date", "total_amount", "vendor_name"),
    2: (*FIELD_LABELS, "line_items"),
}


def labelled_fields(content: Column, version: int) -> Column:
    """Baseline extractor: parse text invoices with `Label: value` and `item | quantity | price | amount` lines.

    Version 1 extracts number, date, total and vendor; version 2 adds due date, addresses and line items. Labels are
    case-insensitive and the first match is used. Missing or unparseable fields are null, as are all fields of a scan.
    """
    if version not in _FIELDS_BY_VERSION:
        raise ValueError(
            f"there is no extractor version {version}; choose from {sorted(_FIELDS_BY_VERSION)}"
        )

    def extract_fields(text: Column) -> Column:
        return struct(
            *(
                _extract_field(text, name).alias(name)
                for name in _FIELDS_BY_VERSION[version]
            )
        )

    return bind_once(
        replace(decode_utf8(content), lit("\r\n"), lit("\n")), extract_fields
    )


def _extract_field(text: Column, name: str) -> Column:
    if name == "line_items":
        return _extract_line_items(text)
    labels = "|".join(map(re.escape, FIELD_LABELS[name]))
    value = trim(regexp_extract(text, rf"(?imd)^ *(?:{labels}) *:(.*)", 1))
    return bind_once(value, _FIELD_PARSERS.get(name, lambda raw: when(raw != "", raw)))


def _extract_line_items(text: Column) -> Column:
    lines = regexp_extract_all(
        text, lit(r"(?md)^[^|\n]*+\| *-?\d+ *\|[^|\n]*+\|[^|\n]*+$"), 0
    )

    def parse_item(cells: Column) -> Column:
        description, quantity, unit_price, amount = (
            trim(cells[position]) for position in range(4)
        )
        return struct(
            description.alias("description"),
            quantity.try_cast("bigint").alias("quantity"),
            parse_amount(unit_price).alias("unit_price"),
            parse_amount(amount).alias("amount"),
        )

    return transform(transform(lines, lambda line: split(line, r"\|")), parse_item)
