"""Tests for file stores and CSV ingestion."""

import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal

from tallyword.plans.stage.inspection import csv_dry_run
from tallyword.plans.support.loads import tickets_csv_load
from tallyword.sources.csv_files import accepted, parse_csv, rejected
from tallyword.sources.files import export_files, list_files, read_files
from tallyword.sources.inputs import INPUT_COLUMNS
from tallyword.sources.listing import walk
from tallyword.sources.spec import TableSpec
from tallyword.sources.table import Table
from tests.helpers import make_df, sort_rows, collect_sorted, stage, write_inputs

EDGE_CASE_PATHS = [
    "plain.txt",
    "a folder/copy (1).txt",
    "_draft/.hidden",
    "_SUCCESS",
    "month=1/100% a+b%20c.csv",
    "10:30 [x]{y}*?#.txt",
    "upload._COPYING_",
    "../outside.txt",
    "/rooted//twice",
    "bücher/谢谢.gz",
    "back\\slash",
]


def make_files_df(spark, files):
    return make_df(spark, INPUT_COLUMNS["stage_files"], stage(files))


def test_exported_files_round_trip_with_edge_case_paths(spark, tmp_path, settings):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    root = str(tmp_path / "a store")
    contents = {path: b"\xff\x00" + path.encode() for path in EDGE_CASE_PATHS}
    export_files(make_files_df(spark, {**contents, "empty.txt": b""}), root)

    assert collect_sorted(
        read_files(spark, root), "relative_path", "content"
    ) == sorted(contents.items())
    listing = list_files(spark, root).collect()
    assert {row.last_modified for row in listing} == {datetime(2024, 5, 6, 7, 8, 9)}
    assert all(row.file_size == len(contents[row.relative_path]) for row in listing)
    assert len({row.file_url for row in listing}) == len(contents)
    assert collect_sorted(list_files(spark, root, "*.csv"), "relative_path") == [
        ("month=1/100% a+b%20c.csv",)
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["a store"]


def test_distributed_listing_matches_spark_without_file_paths_in_plan(spark, tmp_path):
    visible_paths = ["a.txt", "x/b.csv", "x/y/z/c.txt", "w/_k=1/d.md"]
    for name in [
        *visible_paths,
        "_SUCCESS",
        ".hidden/e.txt",
        "x/_temporary/f.txt",
        "x/g.txt._COPYING_",
    ]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    root = str(tmp_path)
    for files_df in list_files(spark, root), read_files(spark, root):
        assert collect_sorted(files_df, "relative_path") == sorted(zip(visible_paths))
        assert not any(root in path for path in files_df.inputFiles())
    expected_df = spark.read.load(
        root, "binaryFile", recursiveFileLookup=True, pathGlobFilter="[!a].{txt,md}"
    )
    actual_df = walk(spark, root, "[!a].{txt,md}", entries_per_task=1)
    assert (
        collect_sorted(actual_df) == collect_sorted(expected_df, *actual_df.columns)
        and actual_df.count() == 2
    )


def test_csv_records_match_stdlib_reader(spark):
    rng = random.Random(3)
    characters = [
        "a",
        " ",
        '"',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        "\t",
        "#",
        "é",
        "🙂",
        "\x00",
        " ",
    ]

    def make_field():
        value = "".join(rng.choices(characters, k=rng.randrange(5)))
        needs_quotes = any(character in value for character in '",\r\n')
        return (
            '"' + value.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.3
            else value
        )

    def make_record():
        return ",".join(
            make_field() for _ in range(rng.choice([0, 1, 2, 3, 3, 3, 3, 4]))
        ) + rng.choice(["\n", "\r\n"])

    files = {
        f"{n}.csv": "".join(make_record() for _ in range(rng.randrange(8)))
        + make_field()
        for n in range(300)
    }
    expected = [
        (name, fields)
        for name, body in files.items()
        for fields in [
            fields for fields in csv.reader(io.StringIO(body, newline="")) if fields
        ][1:]
    ]
    records_df = parse_csv(
        make_files_df(spark, files), TableSpec("any", "a string, b string, c string")
    )
    valid_rows = [
        (name, *(value or None for value in fields))
        for name, fields in expected
        if len(fields) == 3
    ]
    assert collect_sorted(accepted(records_df)) == sort_rows(valid_rows)
    assert collect_sorted(rejected(records_df), "source_file") == sorted(
        (name,) for name, fields in expected if len(fields) != 3
    )


def test_long_field_with_escaped_quotes_is_not_truncated(spark):
    body = 'header\n"' + 'a""\n' * 200_000 + '"\n'
    [(_, value)] = accepted(
        parse_csv(
            make_files_df(spark, {"long.csv": body}), TableSpec("any", "a string")
        )
    ).collect()
    assert value == 'a"\n' * 200_000


def test_invalid_records_are_rejected_with_reason(spark):
    spec = TableSpec(
        "any", "name string, day date, pay decimal(10,2)", max_lengths={"name": 3}
    )
    lines = [
        "header",
        "🙂🙂🙂,2024-02-29,12.50",
        ",,",
        "four,,",
        "a,2023-02-29,",
        "a,,12.5",
        "a,b",
        '5" x,,',
        "z,,",
    ]
    records_df = parse_csv(make_files_df(spark, {"f": "\n".join(lines)}), spec)
    assert collect_sorted(accepted(records_df).drop("source_file")) == [
        ("z", None, None),
        ("🙂🙂🙂", date(2024, 2, 29), Decimal("12.50")),
        (None, None, None),
    ]
    assert collect_sorted(rejected(records_df).drop("source_file")) == [
        (3, "name is longer than 3 characters", "four,,"),
        (4, "day is not a valid date", "a,2023-02-29,"),
        (5, "pay is not a valid decimal(10,2)", "a,,12.5"),
        (6, "has 2 fields instead of 3", "a,b"),
        (7, "name is longer than 3 characters", '5" x,,'),
    ]


def test_load_is_idempotent_for_target_and_quarantine_tables(spark, tmp_path):
    files = {
        "tickets/a.csv": "h\n1,,,,help,Email\nshort\n",
        "tickets/notes.txt": "h\n2,,,,help,Email\n",
    }
    data_dir = write_inputs(tmp_path, stage_files=stage(files))
    out_dir = str(tmp_path / "out")
    for _ in range(2):
        loaded_df = tickets_csv_load(spark, data_dir, out_dir)
        assert collect_sorted(loaded_df, "source_file", "ticket_id") == [
            ("tickets/a.csv", "1")
        ]
    assert collect_sorted(
        Table(spark, f"{out_dir}/support_tickets_quarantine").read(), "raw_record"
    ) == [("short",)]


def test_dry_run_counts_accepted_and_rejected_records(spark, tmp_path):
    files = {
        "tickets/a.csv": "h\n1,,,,help,Email\nshort\nshort\n",
        "tickets/b.csv": "h\nshort\n",
        "tickets/notes.txt": "h\nshort\n",
        "staff/a.csv": "h\n,,,,a lot,,,\n",
    }
    assert collect_sorted(
        csv_dry_run(spark, write_inputs(tmp_path, stage_files=stage(files)))
    ) == [
        ("staff", "salary is not a valid decimal(10,2)", 1, 1, "staff/a.csv", 1),
        ("support_tickets", "accepted", 1, 1, "tickets/a.csv", 1),
        ("support_tickets", "has 1 fields instead of 6", 3, 2, "tickets/a.csv", 2),
    ]
