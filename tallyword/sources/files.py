"""List, read and stream files as DataFrames, and export DataFrame rows as files."""

import math
import os
import posixpath
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, expr, length, timestamp_add, timestamp_diff
from pyspark.sql.streaming import DataStreamReader

from tallyword.functions.dates import UNIX_EPOCH
from tallyword.operators.partitioning import estimated_bytes, spread
from tallyword.session import ship_package, limit_arrow_batch_size, temporary_settings
from tallyword.sources import storage
from tallyword.sources.inputs import read_input
from tallyword.sources.listing import (
    CONTENT_BYTES_PER_TASK,
    listing_columns,
    tasks_can_walk,
    walk,
    with_content,
)
from tallyword.sources.workspace import new_folder

_BINARY_FILE_COLUMNS = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Spark skips names that start with "." or "_" or end in "._COPYING_", Hadoop rejects colons, and "..", "//" or a
# leading or trailing "/" would resolve to another path. These are percent-encoded on disk and decoded in listings.
_NEEDS_ESCAPE = re.compile(r"(?<![^/])[._/]|[%:\\\x00-\x1f]|[_/]\Z|_(?=/)")


def parallel_listing(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that lists even a year of monthly partitions on the executors, with one task per core.

    By default Spark lists up to 32 paths on the driver, and beyond that starts one task per path.
    """
    prefix = "spark.sql.sources.parallelPartitionDiscovery"
    num_cores = spark.sparkContext.defaultParallelism
    return temporary_settings(
        spark, {f"{prefix}.threshold": 8, f"{prefix}.parallelism": num_cores}
    )


def list_files(
    spark: SparkSession, root: str, name_filter: str | None = None
) -> DataFrame:
    """List the non-empty files under `root` as relative_path, file_size, last_modified (UTC) and file_url.

    `name_filter` is a glob over file names, such as `*.csv`. No file is opened. Tasks list the folder and materialize
    the listing in the workspace, unless the folder is accessible only through Spark.
    """
    if tasks_can_walk(spark, root):
        return walk(spark, root, name_filter).select(listing_columns(spark, root))
    return _scan(spark, spark.read, root, name_filter).drop("content")


def read_files(
    spark: SparkSession,
    root: str,
    name_filter: str | None = None,
    since: datetime | None = None,
) -> DataFrame:
    """List `root` and load each file's bytes as `content`. Files older than `since` (UTC) are not opened."""
    if tasks_can_walk(spark, root):
        return with_content(
            _filter_modified_since(walk(spark, root, name_filter), since).select(
                listing_columns(spark, root)
            )
        )
    return pack_small_files(_scan(spark, spark.read, root, name_filter, since))


def watch_files(
    spark: SparkSession,
    root: str,
    name_filter: str | None = None,
    files_per_batch: int = 100_000,
) -> DataFrame:
    """Stream the files under `root`, emitting each path once regardless of the file's age on arrival."""
    return _scan(
        spark,
        _file_stream_reader(spark, _BINARY_FILE_COLUMNS, files_per_batch),
        root,
        name_filter,
    )


def watch_rows(
    spark: SparkSession, root: str, schema: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the rows of the Parquet files under `root`, regardless of each file's age on arrival."""
    return _file_stream_reader(spark, schema, files_per_batch).parquet(
        root, recursiveFileLookup=True
    )


def pack_small_files(files: DataFrame) -> DataFrame:
    """Coalesce small files into larger partitions. By default Spark starts a task for every few dozen files."""
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = math.ceil(estimated_bytes(files) / CONTENT_BYTES_PER_TASK)
    return files.coalesce(min(max(num_cores, num_partitions), 2**31 - 1))


def export_files(files: DataFrame, root: str) -> None:
    """Write rows of relative_path, last_modified (UTC) and content as files under `root`, from the executors.

    Task retries are idempotent. Modification times are preserved on mounted file systems; object stores assign
    their own.
    """
    spark = files.sparkSession
    ship_package(spark)
    storage.make_folder(spark, root)
    modified_micros = timestamp_diff("MICROSECOND", expr(UNIX_EPOCH), "last_modified")
    export_df = spread(
        files.select(
            "relative_path", modified_micros.alias("modified_micros"), "content"
        )
    )
    write_df = export_df.mapInArrow(
        partial(_write_files, storage.to_uri(spark, root)), "unused int"
    )
    with limit_arrow_batch_size(spark):
        write_df.write.format("noop").mode("append").save()


def staged_files(
    spark: SparkSession, data_dir: str, folder: str = "", suffix: str = ""
) -> DataFrame:
    """Return the rows of the `stage_files` input whose path starts with `folder` and ends with `suffix`."""
    path = col("relative_path")
    return read_input(spark, data_dir, "stage_files").filter(
        path.startswith(folder) & path.endswith(suffix)
    )


def to_file_listing(staged_df: DataFrame) -> DataFrame:
    """Convert `stage_files` rows to what `read_files` would return after exporting them, without file_url."""
    epoch_seconds = timestamp_diff("SECOND", expr(UNIX_EPOCH), "last_modified")
    return staged_df.filter(length("content") > 0).select(
        "relative_path",
        length("content").cast("bigint").alias("file_size"),
        timestamp_add("SECOND", epoch_seconds, expr(UNIX_EPOCH)).alias("last_modified"),
        "content",
    )


def unpack_stage(spark: SparkSession, data_dir: str, folder: str = "") -> str:
    """Export one folder of the `stage_files` input as files, and return their root directory."""
    root = new_folder(spark, "stage")
    export_files(staged_files(spark, data_dir, folder), root)
    return root


def _file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Build a reader with a 10,000-year maxFileAge. By default Spark ignores files a week older than the newest."""
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="3650000d"
    )


def _scan(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    root: str,
    name_filter: str | None,
    since: datetime | None = None,
) -> DataFrame:
    with parallel_listing(spark):
        files = reader.load(
            root,
            "binaryFile",
            recursiveFileLookup=True,
            pathGlobFilter=name_filter or "*",
        )
    return _filter_modified_since(files, since).select(
        *listing_columns(spark, root), "content"
    )


def _filter_modified_since(files: DataFrame, since: datetime | None) -> DataFrame:
    return (
        files.filter(col("modificationTime") >= since.replace(tzinfo=UTC))
        if since
        else files
    )


def _write_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = fs.FileSystem.from_uri(root_uri)
    created_folders = set()
    for batch in batches:
        for relative_path, modified_micros, content in zip(*batch.to_pydict().values()):
            path = (
                root
                + "/"
                + _NEEDS_ESCAPE.sub(
                    lambda match: f"%{ord(match[0]):02X}", relative_path
                )
            )
            if (folder := posixpath.dirname(path)) not in created_folders:
                file_system.create_dir(folder)
                created_folders.add(folder)
            with file_system.open_output_stream(path, compression=None) as stream:
                stream.write(content)
            if isinstance(file_system, fs.LocalFileSystem):
                os.utime(path, ns=(modified_micros * 1000, modified_micros * 1000))
    return iter(())
