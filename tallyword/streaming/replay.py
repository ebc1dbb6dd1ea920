"""Replay a table into an inbox in waves. Rows are hash-partitioned into waves, so many arrive late or out of order."""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tallyword.operators.partitioning import spread
from tallyword.sources import storage
from tallyword.sources.files import export_files
from tallyword.sources.workspace import new_folder

WAVES = 3


def deliver_rows(df: DataFrame, inbox: str, waves: int = WAVES) -> Iterator[int]:
    """Write `df` to `inbox` as Parquet files, one wave per iteration, skipping rows that are already there."""
    spark = df.sparkSession
    if storage.last_match(spark, f"{inbox}/wave-*"):
        df = df.exceptAll(
            spark.read.schema(df.schema).parquet(inbox, recursiveFileLookup=True)
        )
    staging_dir = new_folder(spark, "waves")
    waves_df = spread(df, bytes_per_core=2 << 20).withColumn(
        "wave", pmod(xxhash64(*df.columns), lit(waves))
    )
    waves_df.write.partitionBy("wave").parquet(staging_dir)
    storage.make_folder(spark, inbox)
    for wave in range(waves):
        if storage.exists(spark, partition_dir := f"{staging_dir}/wave={wave}"):
            storage.move(spark, partition_dir, f"{inbox}/wave-{uuid4().hex}")
        yield wave


def deliver_files(files_df: DataFrame, inbox: str, waves: int = WAVES) -> Iterator[int]:
    """Export the files in `files_df` to `inbox`, one wave per iteration."""
    for wave in range(waves):
        export_files(
            files_df.filter(pmod(xxhash64("relative_path"), lit(waves)) == wave), inbox
        )
        yield wave
