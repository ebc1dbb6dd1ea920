"""Tests for table storage: atomic commits, idempotent loads and upserts."""

import random

import pytest
from pyspark.sql.functions import assert_true, col, expr

from tallyword.session import temporary_settings
from tallyword.sources.keyed_log import KeyedLog
from tallyword.sources.restaurant_schema import CATEGORIES
from tallyword.sources.table import STREAM_BATCH, Table
from tallyword.sources.workspace import materialize, new_folder, shared_root
from tests.helpers import make_df, sort_rows, collect_sorted

COLUMNS = "key int, version int, value string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


def test_rewrite_adds_column_once_and_preserves_previous_version(spark, table):
    original_df = table.replace(spark.range(3))
    table.rewrite(lambda df: df.withColumn("twice", col("id") * 2), "doubled")
    table.rewrite(lambda df: pytest.fail("a finished step ran again"), "doubled")
    assert collect_sorted(table.read()) == [(0, 0), (1, 2), (2, 4)]
    assert (
        collect_sorted(original_df)
        == collect_sorted(table.read(version=1))
        == [(0,), (1,), (2,)]
    )


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.append(spark.range(2), "first")
    with pytest.raises(Exception, match="stopped"):
        table.append(
            spark.range(100).filter(assert_true(col("id") < 90, "stopped").isNull()),
            "second",
        )
    assert table.read().count() == 2 and not table.holds("second")
    for _ in range(2):
        table.append(spark.range(100), "second")
    assert table.read().count() == 102


def test_append_with_duplicate_load_id_returns_original_rows(spark, table):
    table.append(spark.range(1), "first")
    for df in (spark.range(5, 7), spark.range(9)):
        assert collect_sorted(table.append(df, "second")) == [(5,), (6,)]


def test_only_latest_stream_batch_id_is_retained(spark, table):
    for load_id in (
        "history",
        f"{STREAM_BATCH}0",
        f"{STREAM_BATCH}1",
        "correction",
        f"{STREAM_BATCH}1",
    ):
        table.append(spark.range(1), load_id)
    assert (
        list(table.version().loads) == ["history", f"{STREAM_BATCH}1", "correction"]
        and table.read().count() == 4
    )


def test_replaced_version_folders_are_reported_as_unused(spark, table):
    [old_file] = table.append(spark.range(1, numPartitions=1)).inputFiles()
    assert table.unused_folders() == []
    table.replace(spark.range(2))
    assert [folder.split("/")[-1] for folder in table.unused_folders()] == [
        old_file.split("/")[-2]
    ]


def test_finds_latest_of_many_versions(table):
    for version in range(20):
        assert table.version().number == version
        table.note(reached=version)


def test_appends_match_columns_by_name_and_type(spark, table):
    table.append(make_df(spark, "a int, b string", [(1, "x")]))
    table.append(make_df(spark, "b string, a int", [("y", 2)]))
    assert collect_sorted(table.read()) == [(1, "x"), (2, "y")]
    with pytest.raises(ValueError, match=r"\['a'\]"):
        table.append(make_df(spark, "a string, b string", [("1", "z")]))


def test_truncate_preserves_schema_and_clears_load_ids(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(2), "load")
    table.truncate()
    assert (
        table.read().dtypes == [("id", "bigint")]
        and table.read().isEmpty()
        and not table.holds("load")
    )


def test_upsert_keeps_latest_row_per_key(spark, table):
    rng, latest = random.Random(2), {}
    for batch in range(3):
        rows = [(key, batch, "any") for key in rng.sample([None, *range(20)], 15)]
        table.upsert(
            make_df(spark, COLUMNS, rows), make_df(spark, COLUMNS, rows).select("key")
        )
        latest |= {row[0]: row for row in rows}
    assert collect_sorted(table.read()) == sort_rows(latest.values())


def test_keyed_log_accepts_only_newer_versions_before_and_after_compaction(
    spark, table
):
    rng = random.Random(2)
    latest = {}
    log = KeyedLog(table, "key", bucket_bytes=200)
    for batch in range(3):
        rows = [
            (rng.randrange(20), rng.randrange(9), f"batch {batch}") for _ in range(40)
        ]
        table.append(
            log.newer(make_df(spark, COLUMNS, rows), "version").drop("replaces")
        )
        if batch == 1:
            log.compact(table.read())
        for row in rows:
            latest[row[0]] = max(
                latest.get(row[0], row), row, key=lambda candidate: candidate[1]
            )
    assert {row[0]: row for row in collect_sorted(table.read())} == latest


def test_upsert_rewrites_only_files_with_matching_keys(spark, table):
    table.append(make_df(spark, COLUMNS, [(1, 0, "at rest")]).coalesce(1))
    unaffected_files = set(table.read().inputFiles())
    table.append(
        make_df(spark, COLUMNS, [(None, 0, "old"), (3, 0, "beside it")]).coalesce(1)
    )
    updates_df = make_df(spark, COLUMNS, [(None, 0, "new"), (4, 0, "added")])
    table.upsert(updates_df, updates_df.select("key"))
    assert collect_sorted(table.read(), "key", "value") == [
        (1, "at rest"),
        (3, "beside it"),
        (4, "added"),
        (None, "new"),
    ]
    assert unaffected_files < set(table.read().inputFiles())


def test_conform_defaults_missing_columns_and_preserves_explicit_nulls(spark):
    assert collect_sorted(
        CATEGORIES.conform(make_df(spark, "category_id string", [("a",)]))
    ) == [("a", None, None, True)]
    assert collect_sorted(
        CATEGORIES.conform(make_df(spark, "is_active boolean", [(None,)]))
    ) == [(None,) * 4]
    for schema in ("colour string", "category_id int"):
        with pytest.raises(ValueError, match=schema):
            CATEGORIES.conform(make_df(spark, schema, []))


def test_temporary_settings_are_restored_on_error(spark):
    overrides = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.files.maxRecordsPerFile": 5,
    }
    with pytest.raises(InterruptedError), temporary_settings(spark, overrides):
        raise InterruptedError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_intermediate_data_is_written_under_shared_root(spark):
    assert new_folder(spark, "job") != new_folder(spark, "job")
    materialized_df = materialize(
        spark.range(5).withColumn("draw", expr("uuid()")), "job"
    )
    assert all(
        shared_root(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
