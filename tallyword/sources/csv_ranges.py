"""Split CSV files into record-aligned byte ranges so that a single file can be read in parallel.

Quoted fields may contain newlines, so a task that starts mid-file cannot identify record boundaries. Each split is
therefore scanned speculatively for both initial states, outside and inside quotes. A running parity over the resulting
statistics, one row per split, then selects the correct scan (Ge et al., 2019).
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lag,
    lit,
    sequence,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tallyword.sources.csv_records import Lines
from tallyword.sources.task_files import locate

_SCAN_RESULT_TYPE = pa.struct(
    {
        "ends_inside": pa.bool_(),
        "records": pa.int64(),
        "end": pa.int64(),
        "feeds": pa.int64(),
    }
)
_SPLIT_STATS_SCHEMA = pa.schema(
    {
        "first_byte": pa.int64(),
        "feeds": pa.int64(),
        "outside": _SCAN_RESULT_TYPE,
        "inside": _SCAN_RESULT_TYPE,
    }
)
_LOOKAHEAD_BYTES = 1 << 16


def compute_record_ranges(files: DataFrame, split_bytes: int) -> DataFrame:
    """Return the byte ranges of listed files: relative_path, file_url, start, end, records_before and feeds_before.

    A file of up to `split_bytes` becomes a single range without being opened. Larger files need one extra read pass.
    """
    listing = files.select("relative_path", "file_url", "file_size")
    is_small_file = col("file_size") <= split_bytes
    small_file_ranges = listing.where(is_small_file).selectExpr(
        "relative_path",
        "file_url",
        "0L AS start",
        "file_size AS end",
        "0L AS records_before",
        "0L AS feeds_before",
    )
    offsets = explode(sequence(lit(0), col("file_size") - 1, lit(split_bytes)))
    splits = _repartition_splits(
        listing.where(~is_small_file).withColumn("offset", offsets), split_bytes
    )
    schema = StructType([*splits.schema, *from_arrow_schema(_SPLIT_STATS_SCHEMA)])
    ranges = _resolve_ranges(
        splits.mapInArrow(partial(_scan_splits, split_bytes), schema), split_bytes
    )
    return small_file_ranges.union(
        _repartition_splits(ranges, split_bytes).select(small_file_ranges.columns)
    )


def read_range(file_url: str, start: int, end: int) -> bytes:
    """Read the byte range [`start`, `end`) of a file from within a task."""
    with _open_file(file_url) as file:
        return file.read_at(end - start, start)


def _repartition_splits(splits: DataFrame, split_bytes: int) -> DataFrame:
    """Repartition explicitly to prevent Spark from coalescing partitions: the rows are tiny but costly to process."""
    num_partitions = int(splits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return splits.repartitionById(
        num_partitions,
        expr(f"int(pmod(hash(file_url) + offset DIV {split_bytes}, {num_partitions}))"),
    )


def _resolve_ranges(split_stats: DataFrame, split_bytes: int) -> DataFrame:
    """Resolve each split's quote state and compute the byte range of the records that end in it."""
    file_window = Window.partitionBy("file_url").orderBy("offset")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    # A split toggles the quote state, preserves it, or resets it to a value independent of the initial state.
    toggle = col("outside.ends_inside").cast("int")
    resets_state = col("outside.ends_inside") == col("inside.ends_inside")
    toggle_count = F.sum(toggle).over(file_window)
    ends_inside = (
        col("flips")
        - F.max(when(resets_state, col("flips") - toggle).otherwise(0)).over(
            file_window
        )
    ) % 2 == 1
    selected_scan = when(lag("ends_inside").over(file_window), col("inside")).otherwise(
        col("outside")
    )
    is_last = col("offset") + split_bytes >= col("file_size")
    return (
        split_stats.withColumn("flips", toggle_count)
        .withColumn("ends_inside", ends_inside)
        .withColumn("reading", selected_scan)
        .withColumn(
            "end",
            when(is_last, col("file_size")).otherwise(
                col("first_byte") + col("reading.end")
            ),
        )
        .withColumn(
            "feeds_to_end",
            zeroifnull(F.sum("feeds").over(preceding_window)) + col("reading.feeds"),
        )
        .withColumn("start", zeroifnull(F.max("end").over(preceding_window)))
        .withColumn(
            "feeds_before", zeroifnull(F.max("feeds_to_end").over(preceding_window))
        )
        .withColumn(
            "records_before",
            zeroifnull(F.sum("reading.records").over(preceding_window)),
        )
        .where(col("end") > col("start"))
    )


def _scan_splits(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def scan_both_quote_states(split: dict) -> dict:
        first_byte, content = _read_whole_lines(
            split["file_url"], split["offset"], split_bytes
        )
        scan_results = {
            state: Lines(content, state == "inside").reading()._asdict()
            for state in ("outside", "inside")
        }
        return {
            **split,
            "first_byte": first_byte,
            "feeds": content.count(b"\n"),
            **scan_results,
        }

    for batch in batches:
        split_stats = list(map(scan_both_quote_states, batch.to_pylist()))
        yield pa.RecordBatch.from_pylist(
            split_stats, pa.schema([*batch.schema, *_SPLIT_STATS_SCHEMA])
        )


def _read_whole_lines(file_url: str, offset: int, size: int) -> tuple[int, bytes]:
    """Return the start offset and full content of the lines that begin within `size` bytes from `offset`."""
    with _open_file(file_url) as file:
        file.seek(max(0, offset - 1))
        buffer = file.read(size + 1) if offset else b"\n" + file.read(size)
        skipped, _, content = buffer.partition(b"\n")
        chunks = [content]
        while chunks[-1] and not chunks[-1].endswith(b"\n"):
            chunks.append(b"".join(file.read(_LOOKAHEAD_BYTES).partition(b"\n")[:2]))
    return offset + len(skipped), b"".join(chunks)


def _open_file(file_url: str) -> pa.NativeFile:
    file_system, path = locate(file_url)
    return file_system.open_input_file(path)
