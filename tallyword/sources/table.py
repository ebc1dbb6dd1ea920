"""Versioned Parquet tables with atomic commits.

Spark cannot overwrite a Parquet directory that it is reading, and rerunning a plain append duplicates its rows.
Each change is therefore written to a new directory, then committed by a small, numbered JSON manifest that lists the
table's data paths. A job that stops before the manifest exists leaves the table unchanged. Nothing is ever deleted,
so DataFrames over earlier versions stay valid. A table supports one writer at a time.

A write may be partitioned into subdirectories, for example by month. Readers can then prune partitions by value.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallyword.operators.joins import null_safe_join_condition
from tallyword.sources import storage

logger = logging.getLogger(__name__)

# Prefix for streaming load IDs. Only the last micro-batch is ever replayed, so a table retains only that ID.
STREAM_BATCH = "stream batch "

_PART = "table_part"


@dataclass(frozen=True)
class Version:
    """A table snapshot: its schema, data paths, the directory written by each load and writer metadata (`notes`)."""

    number: int = 0
    schema: dict | None = None
    paths: list[str] = field(default_factory=list)
    loads: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    @property
    def whole_folders(self) -> int:
        """The number of unpartitioned data paths in this version."""
        return sum(_parse_partition(path) is None for path in self.paths)


class Table:
    """A versioned table stored at `path`.

    Methods that take a `load_id` record it in the commit and do nothing if that load is already committed.
    This makes them idempotent and safe to retry after a failure.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the latest by default. A table with no commits is at version 0."""
        number = number or self._latest_number()
        return (
            Version(
                **json.loads(storage.read_file(self.spark, self._record_path(number)))
            )
            if number
            else Version()
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return storage.exists(self.spark, self._record_path(1))

    def holds(self, load_id: str) -> bool:
        """Return whether the latest version includes the load or rewrite with this ID."""
        return load_id in self.version().loads

    def read(
        self, version: int | None = None, parts: Callable[[str], bool] = lambda _: True
    ) -> DataFrame:
        """Read the given version, or the latest by default, pruning partitions that fail the `parts` predicate."""
        snapshot = self.version(version)
        if snapshot.schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        selected_paths = [
            path
            for path in snapshot.paths
            if _parse_partition(path) is None or parts(_parse_partition(path))
        ]
        return self._scan(snapshot.schema, selected_paths)

    def unused_folders(self) -> list[str]:
        """List data directories the latest version does not reference, left by older versions or failed writes."""
        current = self.version()
        referenced_dirs = {path.partition("/")[0] for path in current.paths}
        return [
            path
            for path in storage.matches(self.spark, f"{self.path}/data/*")
            if _relative_path(path) not in referenced_dirs
        ]

    def create(self, schema: StructType) -> None:
        """Commit an empty version with the given schema, replacing any existing contents."""
        self._commit(Version(self.version().number, schema.jsonValue()))

    def truncate(self) -> None:
        """Remove all rows and clear the load history."""
        self.create(self.read().schema)

    def replace(self, rows: DataFrame, **notes) -> DataFrame:
        """Overwrite the table with `rows` and return the written rows. `rows` may be derived from this table."""
        current = self.version()
        snapshot = Version(
            current.number, rows.schema.jsonValue(), self._write(rows), notes=notes
        )
        self._commit(snapshot)
        return self._scan(snapshot.schema, snapshot.paths)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        load_id: str | None = None,
        part: Column | None = None,
        **notes,
    ) -> None:
        """Rewrite the table by applying `transform`, for example to add a column or compact files."""
        current = self.version()
        if load_id not in current.loads:
            transformed_df = transform(self.read(current.number))
            snapshot = replace(
                current,
                schema=transformed_df.schema.jsonValue(),
                paths=self._write(transformed_df, part, load_id),
            )
            self._commit(snapshot, load_id, notes)

    def append(
        self,
        rows: DataFrame,
        load_id: str | None = None,
        part: Column | None = None,
        **notes,
    ) -> DataFrame:
        """Append `rows`, matching columns by name, and return the written rows. A new table uses their schema."""
        current = self.version()
        schema = current.schema or rows.schema.jsonValue()
        if load_id in current.loads:
            return self._scan(schema, [current.loads[load_id]])
        new_paths = self._write(_align_to_schema(rows, schema), part, load_id)
        self._commit(
            replace(current, schema=schema, paths=[*current.paths, *new_paths]),
            load_id,
            notes,
        )
        return self._scan(schema, new_paths)

    def note(self, **notes) -> None:
        """Commit a metadata-only update."""
        self._commit(self.version(), None, notes)

    def upsert(
        self, rows: DataFrame, keys: DataFrame, load_id: str | None = None, **notes
    ) -> None:
        """Delete existing rows that match `keys` using null-safe equality, and insert `rows`.

        Only files containing a matching key are rewritten. The output is range-partitioned by key, so key ranges that
        no longer change end up in their own files. Use KeyedLog for frequent updates to scattered keys.
        """
        current = self.version()
        if load_id in current.loads:
            return
        schema = current.schema or rows.schema.jsonValue()
        touched_files, untouched_files = self._split_files(
            self._scan(schema, current.paths), keys
        )
        existing_df = self._scan(schema, touched_files).alias("stored")
        delete_condition = null_safe_join_condition("stored", "dropped", keys.columns)
        merged_df = existing_df.join(
            keys.alias("dropped"), delete_condition, "anti"
        ).unionByName(_align_to_schema(rows, schema))
        paths = [
            *untouched_files,
            *self._write(merged_df.repartitionByRange(*keys.columns)),
        ]
        self._commit(replace(current, schema=schema, paths=paths), load_id, notes)

    def _split_files(
        self, existing_df: DataFrame, keys: DataFrame
    ) -> tuple[list[str], list[str]]:
        """Split the input files of `existing_df` into those that contain any of `keys` and those that do not."""
        files = {_relative_path(file) for file in existing_df.inputFiles()}
        if len(files) <= 1:
            return sorted(files), []
        file_keys_df = existing_df.select(*keys.columns, "_metadata.file_path").alias(
            "stored"
        )
        matched_df = file_keys_df.join(
            keys.alias("wanted"),
            null_safe_join_condition("stored", "wanted", keys.columns),
            "left_semi",
        )
        touched_files = {
            _relative_path(row.file_path)
            for row in matched_df.select("file_path").distinct().collect()
        }
        return sorted(touched_files), sorted(files - touched_files)

    def _scan(self, schema: dict, paths: Sequence[str]) -> DataFrame:
        spark_schema = StructType.fromJson(schema)
        if not paths:
            null_columns = [
                lit(None).cast(c.dataType).alias(c.name, metadata=c.metadata)
                for c in spark_schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        return self.spark.read.schema(spark_schema).parquet(
            *(f"{self.path}/data/{path}" for path in paths)
        )

    def _write(
        self, rows: DataFrame, part: Column | None = None, load_id: str | None = None
    ) -> list[str]:
        data_dir = f"{self.path}/data/{uuid4().hex}"
        if part is None:
            rows.write.parquet(data_dir)
            return [_relative_path(data_dir)]
        if load_id is not None:
            raise ValueError("a change with a load id cannot be split into parts")
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        rows.withColumn(_PART, part).hint("rebalance", _PART).write.partitionBy(
            _PART
        ).parquet(data_dir)
        return [
            _relative_path(path)
            for path in storage.matches(self.spark, f"{data_dir}/{_PART}=*")
        ]

    def _commit(
        self, snapshot: Version, load_id: str | None = None, notes: dict | None = None
    ) -> None:
        """Commit `snapshot` as the version after the one it was derived from. Fails if that version already exists."""
        loads = (
            snapshot.loads
            if load_id is None
            else _with_load(snapshot.loads, load_id, snapshot.paths[-1])
        )
        next_version = replace(
            snapshot,
            number=snapshot.number + 1,
            loads=loads,
            notes={**snapshot.notes, **(notes or {})},
        )
        temp_path = f"{self.path}/versions/{uuid4().hex}.draft"
        storage.write_new_file(
            self.spark, temp_path, json.dumps(asdict(next_version)).encode()
        )
        storage.move(self.spark, temp_path, self._record_path(next_version.number))
        logger.info(
            "%s is at version %d (load %r)", self.path, next_version.number, load_id
        )

    def _latest_number(self) -> int:
        """Return the latest version number.

        Versions are contiguous, so a binary search avoids listing the many manifests that a stream produces.
        """

        def is_missing(number: int) -> bool:
            return not storage.exists(self.spark, self._record_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _record_path(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"


def list_tables(spark: SparkSession, folder: str) -> dict[str, Table]:
    """Return the tables stored directly under `folder`, keyed by name."""
    names = [
        path.split("/")[-2] for path in storage.matches(spark, f"{folder}/*/versions")
    ]
    return {
        name: table
        for name in names
        if (table := Table(spark, f"{folder}/{name}")).exists()
    }


def _with_load(loads: dict[str, str], load_id: str, folder: str) -> dict[str, str]:
    if load_id.startswith(STREAM_BATCH):
        loads = {
            existing_id: data_dir
            for existing_id, data_dir in loads.items()
            if not existing_id.startswith(STREAM_BATCH)
        }
    return {**loads, load_id: folder}


def _parse_partition(path: str) -> str | None:
    return path.partition(f"/{_PART}=")[2].partition("/")[0] or None


def _relative_path(file_uri: str) -> str:
    return file_uri.rpartition("/data/")[2]


def _align_to_schema(rows: DataFrame, schema: dict) -> DataFrame:
    expected_types = {
        column.name: column.dataType.simpleString()
        for column in StructType.fromJson(schema)
    }
    if dict(rows.dtypes) != expected_types:
        mismatched_columns = sorted(
            {name for name, _ in set(rows.dtypes) ^ set(expected_types.items())}
        )
        raise ValueError(f"rows do not fit the table in columns {mismatched_columns}")
    return (
        rows if rows.columns == list(expected_types) else rows.select(*expected_types)
    )
