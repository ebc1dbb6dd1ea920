"""Load CSV files into typed tables and quarantine invalid records.

Files are comma-separated UTF-8 with one header record. Records end in LF or CRLF, and quoted fields may contain
commas, line breaks and doubled quotes. Fields map to columns by position, empty fields are null, and nothing is trimmed.

Large files are read in parallel as record-aligned byte ranges, so file size is not limited. Spark's multi-line CSV
source reads each file in one task, rewrites line breaks inside quotes and miscounts records with mixed line endings.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    get,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    size,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, StringType

from tallyword.functions.parsing import parse_decimal, parse_iso_date
from tallyword.operators.partitioning import cached, spread
from tallyword.session import ship_package
from tallyword.sources.csv_ranges import read_range, compute_record_ranges
from tallyword.sources.csv_records import Lines
from tallyword.sources.spec import TableSpec
from tallyword.sources.table import Table

# Approximate size of each split of a large file.
SPLIT_BYTES = 16 << 20
# A record's position in its file: its record number (excluding the header) and starting line. Both are 1-based.
POSITION_COLUMNS = ("record_number", "start_line")

_RECORD_SCHEMA = "source_file string, record_number bigint, start_line bigint, _fields array<binary>, raw_record binary"
_BYTES_PER_BATCH = 4 << 20


def parse_csv(
    files: DataFrame, spec: TableSpec, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Parse CSV files into one row per record. `files` is a file listing, or rows of relative_path and content.

    Returns source_file, `POSITION_COLUMNS`, the `spec` columns and, for invalid records, reject_reason and raw_record.
    Listed files are split roughly every `split_bytes`, which does not affect the result. Invalid UTF-8 becomes U+FFFD.
    """
    ship_package(files.sparkSession)
    is_listing = "file_url" in files.columns
    sources = (
        compute_record_ranges(files, split_bytes)
        if is_listing
        else spread(files.select("relative_path", "content"))
    )
    fields = {
        column.name: _text(get("_fields", index))
        for index, column in enumerate(spec.schema)
    }
    raw_df = sources.mapInArrow(_read_records, _RECORD_SCHEMA).withColumns(fields)
    raw_df = raw_df.withColumns({name: nullif(name, lit("")) for name in fields})
    return raw_df.withColumn("reject_reason", _reject_reason(spec)).select(
        "source_file",
        *POSITION_COLUMNS,
        *(
            _cast_field(col(column.name), column.dataType).alias(column.name)
            for column in spec.schema
        ),
        "reject_reason",
        when(col("reject_reason").isNotNull(), _text(col("raw_record"))).alias(
            "raw_record"
        ),
    )


def accepted(records: DataFrame, traced: bool = False) -> DataFrame:
    """Return the valid records with source_file and the declared columns, plus `POSITION_COLUMNS` if `traced`."""
    valid_df = records.filter(col("reject_reason").isNull()).drop(
        "reject_reason", "raw_record"
    )
    return valid_df if traced else valid_df.drop(*POSITION_COLUMNS)


def rejected(records: DataFrame, *further: str) -> DataFrame:
    """Return the invalid records with their raw text, reject reason and any extra columns named in `further`."""
    invalid_df = records.filter(col("reject_reason").isNotNull())
    return invalid_df.select(
        "source_file", "record_number", "reject_reason", "raw_record", *further
    )


def load_csv(
    files: DataFrame,
    spec: TableSpec,
    folder: str,
    id_column: str | None = None,
    traced: bool = False,
    split_bytes: int = SPLIT_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the tables `<name>` and `<name>_quarantine` in `folder` with the records of `files`, and return both.

    With `id_column`, each valid record gets a surrogate key that is unique within the table. Valid records keep
    `POSITION_COLUMNS` only if `traced`; quarantined records always do.
    """
    spark = files.sparkSession
    with cached(parse_csv(files, spec, split_bytes)) as records:
        quarantine_df = Table(spark, f"{folder}/{spec.name}_quarantine").replace(
            rejected(records, "start_line")
        )
        valid_df = accepted(records, traced)
        output_df = (
            valid_df.withColumn(id_column, monotonically_increasing_id())
            if id_column
            else valid_df
        )
        return Table(spark, f"{folder}/{spec.name}").replace(output_df), quarantine_df


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse each file or byte range, combining the records of small files into larger batches."""
    buffer, buffered_bytes = [], 0
    for source in (row for batch in batches for row in batch.to_pylist()):
        buffer.append(_parse_records(source))
        buffered_bytes += buffer[-1].nbytes
        if buffered_bytes > _BYTES_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _parse_records(source: dict) -> pa.RecordBatch:
    is_range = "file_url" in source
    lines = Lines(
        read_range(source["file_url"], source["start"], source["end"])
        if is_range
        else source["content"]
    )
    raw_records = lines.raw_records()
    record_offset = source.get("records_before", 0)
    records = {
        "source_file": pa.repeat(source["relative_path"], len(raw_records)),
        "record_number": record_offset + np.arange(len(raw_records)),
        "start_line": 1 + source.get("feeds_before", 0) + lines.feeds_before_records(),
        "_fields": lines.fields(),
        "raw_record": raw_records,
    }
    # Skip record 0, which is the header.
    return pa.record_batch(records).slice(min(len(raw_records), record_offset == 0))


def _text(content: Column) -> Column:
    return make_valid_utf8(content.cast("string"))


def _cast_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DateType):
        return parse_iso_date(text)
    if isinstance(data_type, DecimalType):
        return parse_decimal(text, data_type)
    return text.try_cast(data_type)


def _reject_reason(spec: TableSpec) -> Column:
    expected = len(spec.schema)
    actual = size("_fields")
    errors = [
        when(
            actual != expected,
            format_string(f"has %d fields instead of {expected}", actual),
        )
    ]
    for column in spec.schema:
        if not isinstance(column.dataType, StringType):
            text = col(column.name)
            cast_failed = text.isNotNull() & _cast_field(text, column.dataType).isNull()
            errors.append(
                when(
                    cast_failed,
                    f"{column.name} is not a valid {column.dataType.simpleString()}",
                )
            )
    return coalesce(*errors, spec.length_problem())
