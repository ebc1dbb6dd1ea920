"""Tests that CSV parsing is independent of input split boundaries, using synthetic malformed files."""

import csv
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import isnull, spark_partition_id

from tallyword.plans.support.loads import load_call_archive
from tallyword.sources.csv_files import parse_csv
from tallyword.sources.csv_records import Lines
from tallyword.sources.files import list_files
from tallyword.sources.spec import TableSpec
from tallyword.sources.table import Table
from tests.helpers import collect_sorted

PIECES = ["a", "é", " ", '"', '"', '""', ",", ",", "\n", "\r\n", ',"', '",']


def parse_with_stdlib(text):
    """Return (start line, fields) for each non-empty record parsed by csv.reader."""
    reader = csv.reader(io.StringIO(text, newline=""))
    records = []
    start_line = 1
    for fields in reader:
        records += [(start_line, fields)] * bool(fields)
        start_line = reader.line_num + 1
    return records


@settings(deadline=None, max_examples=1_000)
@given(st.lists(st.sampled_from(PIECES), max_size=30).map("".join))
def test_quote_handling_matches_stdlib_reader(text):
    lines = Lines(text.encode())
    fields = [
        [field.decode() for field in record] for record in lines.fields().to_pylist()
    ]
    assert list(zip(lines.feeds_before_records() + 1, fields)) == parse_with_stdlib(
        text
    )


@pytest.mark.parametrize("split_bytes", [1, 7, 100])
def test_parsing_is_independent_of_split_boundaries(spark, tmp_path, split_bytes):
    rng = random.Random(split_bytes)
    files = {
        f"{i}.csv": "".join(rng.choices(PIECES, k=rng.randrange(1, 150)))
        for i in range(20)
    }
    files["quoted.csv"] = (
        '\n\nh\n"' + "a,b\n" * 80 + '",' + "x" * 300 + "\n\n\r\nlast,one"
    )
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    expected = [
        (
            name,
            record_number,
            start_line,
            *([value or None for value in fields] + [None])[:2],
            len(fields) == 2,
        )
        for name, text in sorted(files.items())
        for record_number, (start_line, fields) in list(
            enumerate(parse_with_stdlib(text))
        )[1:]
    ]
    records_df = parse_csv(
        list_files(spark, str(tmp_path)),
        TableSpec("any", "a string, b string"),
        split_bytes,
    )
    assert (
        collect_sorted(
            records_df.withColumn("reject_reason", isnull("reject_reason")).drop(
                "raw_record"
            )
        )
        == expected
    )


def test_single_file_is_split_evenly_across_partitions(spark, tmp_path):
    (tmp_path / "one.csv").write_text("header\n" + '"two\nlines"\n' * 8_000)
    records_df = parse_csv(
        list_files(spark, str(tmp_path)),
        TableSpec("any", "a string"),
        split_bytes=6_000,
    )
    partition_sizes = [
        size for _, size in records_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        len(partition_sizes) == 8
        and sum(partition_sizes) == 8_000
        and max(partition_sizes) < 1_100
    )


def test_archive_load_tracks_record_lineage_and_is_idempotent(spark, tmp_path):
    archive = tmp_path / "the calls.csv"
    archive.write_bytes(
        b'h\n,,,,,,"Hi\r\nthere"\r\n2024-13-01,,,,,,\n\n,,,,,\n,,,,,,lone\rreturn \xff'
    )
    for _ in range(2):
        loaded_df = load_call_archive(
            spark, str(archive), str(tmp_path / "out"), split_bytes=10
        )
        assert collect_sorted(
            loaded_df, "record_number", "start_line", "accepted", "transcript"
        ) == [
            (1, 2, True, "Hi\r\nthere"),
            (2, 4, False, None),
            (3, 6, False, None),
            (4, 7, True, "lone\rreturn �"),
        ]
    quarantine_df = Table(spark, f"{tmp_path}/out/call_transcripts_quarantine").read()
    assert collect_sorted(
        quarantine_df, "source_file", "start_line", "reject_reason"
    ) == [
        ("the calls.csv", 4, "date_created is not a valid date"),
        ("the calls.csv", 6, "has 6 fields instead of 7"),
    ]
