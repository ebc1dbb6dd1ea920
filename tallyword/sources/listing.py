"""Distributed file listing and reading. The listing is a DataFrame and is never collected in a single process."""

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    replace,
    substr,
    substring_index,
    timestamp_add,
    timestamp_millis,
    try_url_decode,
    unix_seconds,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyword.functions.dates import UNIX_EPOCH
from tallyword.functions.python import batch_udf
from tallyword.operators.joins import union_all
from tallyword.session import ship_package
from tallyword.sources import storage
from tallyword.sources.task_files import locate
from tallyword.sources.workspace import materialize

LISTING_COLUMNS = "relative_path string, file_size bigint, last_modified timestamp_ntz, file_url string"
CONTENT_BYTES_PER_TASK = 4 << 20

# A null length marks a directory that has not been listed yet.
_ENTRY_SCHEMA = "path string, length bigint, modified_millis bigint"
_ENTRIES_PER_TASK = 10_000


def tasks_can_walk(spark: SparkSession, root: str) -> bool:
    """Return whether `root` is a directory PyArrow can access, rather than a file, a glob or a Spark-only store."""
    try:
        file_system, path = locate(storage.qualify_path(spark, root))
        return file_system.get_file_info(path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def walk(
    spark: SparkSession,
    root: str,
    name_filter: str | None = None,
    entries_per_task: int = _ENTRIES_PER_TASK,
) -> DataFrame:
    """List the path, length and modificationTime of the files Spark's binaryFile source would find under `root`.

    Each task recurses until it has seen `entries_per_task` entries. Any remaining directories are repartitioned and
    listed in the next round.
    """
    ship_package(spark)
    schema = StructType.fromDDL(_ENTRY_SCHEMA)
    parallelism = spark.sparkContext.defaultParallelism
    list_entries = partial(_descend, to_arrow_schema(schema), entries_per_task)
    dirs_df = spark.range(1, numPartitions=1).select(
        lit(storage.qualify_path(spark, root)).alias("path")
    )
    entry_dfs = []
    while True:
        entry_dfs.append(
            materialize(dirs_df.mapInArrow(list_entries, schema), "listing")
        )
        pending_df = entry_dfs[-1].where(isnull("length")).select("path")
        if pending_df.isEmpty():
            break
        dirs_df = pending_df.repartition(parallelism)
    files_df = union_all(entry_dfs).where(col("length") > 0)
    if name_filter:
        files_df = files_df.where(
            substring_index("path", "/", -1).rlike(
                storage.glob_as_regex(spark, name_filter)
            )
        )
    return files_df.select(
        "path", "length", timestamp_millis("modified_millis").alias("modificationTime")
    )


def listing_columns(spark: SparkSession, root: str) -> list[Column]:
    """Build the LISTING_COLUMNS expressions from the path, length and modificationTime of files under `root`."""
    raw_path = substr(
        "path", lit(len(storage.qualify_path(spark, root).rstrip("/")) + 2)
    )
    decoded_path = try_url_decode(replace(raw_path, lit("+"), lit("%2B")))
    return [
        coalesce(decoded_path, raw_path).alias("relative_path"),
        col("length").alias("file_size"),
        timestamp_add(
            "SECOND", unix_seconds("modificationTime"), expr(UNIX_EPOCH)
        ).alias("last_modified"),
        col("path").alias("file_url"),
    ]


def with_content(listing_df: DataFrame) -> DataFrame:
    """Add each file's bytes to a materialized listing as `content`. Each task reads a few megabytes of files."""
    file_count, total_bytes = listing_df.agg(count("*"), F.sum("file_size")).first()
    parallelism = listing_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        min(
            file_count,
            max(parallelism, math.ceil(total_bytes / CONTENT_BYTES_PER_TASK)),
        )
        if file_count
        else 1
    )
    return listing_df.repartition(num_partitions, "file_url").withColumn(
        "content", batch_udf(_read_contents, "binary")("file_url")
    )


def _descend(
    schema: pa.Schema, allowance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pending_dirs = batch["path"].to_pylist()
        while pending_dirs:
            current_dir = pending_dirs.pop()
            file_system, path = locate(current_dir)
            children = [
                child
                for child in file_system.get_file_info(fs.FileSelector(path))
                if _is_visible(child)
            ]
            allowance -= len(children)
            for start in range(0, len(children), _ENTRIES_PER_TASK):
                entries = []
                for child in children[start : start + _ENTRIES_PER_TASK]:
                    url = f"{current_dir.rstrip('/')}/{child.base_name}"
                    if child.is_file:
                        entries.append(
                            {
                                "path": url,
                                "length": child.size,
                                "modified_millis": child.mtime_ns // 10**6,
                            }
                        )
                    elif allowance > 0:
                        pending_dirs.append(url)
                    else:
                        entries.append({"path": url})
                yield pa.RecordBatch.from_pylist(entries, schema)


def _is_visible(entry: fs.FileInfo) -> bool:
    """Return whether Spark would list `entry`. It skips hidden names, markers like _SUCCESS and in-progress uploads."""
    name = entry.base_name
    is_hidden = (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )
    return entry.type in (fs.FileType.File, fs.FileType.Directory) and not is_hidden


def _read_contents(urls: list[str]) -> list[bytes]:
    """Read each file's bytes. The URLs come from one listing, so they share a file system."""
    file_system, first_path = locate(urls[0])
    prefix_length = len(urls[0]) - len(first_path)

    def read_bytes(url: str) -> bytes:
        with file_system.open_input_file(url[prefix_length:]) as file:
            return file.read()

    return [read_bytes(url) for url in urls]
