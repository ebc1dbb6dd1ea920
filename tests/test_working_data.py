"""Tests that intermediate tables are cleaned up once no longer needed, without affecting other data."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import assert_true, col

from tallyword.operators.partitioning import run_concurrently
from tallyword.sources import storage
from tallyword.sources.table import Table
from tallyword.sources.task_files import SharedRows
from tallyword.sources.workspace import (
    WorkingData,
    materialize,
    new_folder,
    shared_root,
)
from tallyword.streaming.batches import start_batches


def count_working_folders(spark, prefix):
    return len(storage.matches(spark, f"{shared_root(spark)}/tallyword/{prefix}-*"))


def test_scope_cleans_up_only_its_own_materialized_data(spark):
    existing_df = materialize(spark.range(1), "earlier")
    with WorkingData(), ThreadPoolExecutor() as pool:
        output_df = Table(spark, new_folder(spark, "output")).replace(
            materialize(spark.range(2), "passing")
        )
        other_thread_df = pool.submit(
            materialize, spark.range(3), "other-thread"
        ).result()
        assert count_working_folders(spark, "passing") == 1
    assert count_working_folders(spark, "passing") == 0
    assert [df.count() for df in (existing_df, output_df, other_thread_df)] == [1, 2, 3]


def test_scope_cleans_up_concurrent_writes_and_shared_rows(spark):
    df = spark.range(1)
    with WorkingData():
        run_concurrently(
            spark,
            [lambda: materialize(df, "aside"), lambda: SharedRows.of(df, "aside")],
        )
        assert count_working_folders(spark, "aside") == 2
    assert count_working_folders(spark, "aside") == 0


def test_nested_scope_retains_only_latest_result_and_promotes_it_to_parent(spark):
    with WorkingData():
        with WorkingData() as scope:
            df = spark.range(2)
            for _ in range(3):
                df = materialize(df.union(df), "doubled")
                scope.discard(sparing=df)
                assert count_working_folders(spark, "doubled") == 1
            scope.keep(df)
        assert df.count() == 16
    assert count_working_folders(spark, "doubled") == 0


def test_keep_and_discard_reject_derived_dataframes(spark):
    with WorkingData() as scope:
        derived_df = materialize(spark.range(2), "base").filter("id = 1")
        for method in (scope.keep, scope.discard):
            with pytest.raises(ValueError, match="not materialized"):
                method(derived_df)
        assert derived_df.count() == 1


def test_failed_write_is_cleaned_up(spark):
    with pytest.raises(Exception, match="stopped"), WorkingData():
        materialize(
            spark.range(9, numPartitions=1).filter(
                assert_true(col("id") < 8, "stopped").isNull()
            ),
            "failed",
        )
    assert count_working_folders(spark, "failed") == 0


def test_stream_cleans_up_intermediate_data_after_each_batch(spark, tmp_path):
    spark.range(3, numPartitions=3).write.parquet(f"{tmp_path}/inbox")
    stream_df = (
        spark.readStream.schema("id bigint")
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/inbox")
    )
    table = Table(spark, f"{tmp_path}/ids")
    folder_counts = []

    def write_batch(batch_df, load_id):
        table.append(materialize(batch_df, "batch"), load_id)
        folder_counts.append(count_working_folders(spark, "batch"))

    start_batches(stream_df, f"{tmp_path}/progress", write_batch, every=None)
    assert folder_counts == [1, 1, 1] and count_working_folders(spark, "batch") == 0
    assert table.read().count() == 3
