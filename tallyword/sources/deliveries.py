"""Idempotent incremental loads: detect the input rows that a stored table does not contain yet."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    lit,
    timestamp_millis,
    unix_millis,
    when,
    xxhash64,
)

from tallyword.functions.draws import KeyedRandom
from tallyword.operators.joins import null_safe_join_condition
from tallyword.sources import storage
from tallyword.sources.spec import TableSpec
from tallyword.sources.table import Table
from tallyword.sources.workspace import materialize


@dataclass(frozen=True)
class Delivery:
    """A Parquet file or folder to load incrementally into `table`.

    `rows` holds all source rows. `missing` holds those not yet loaded, or is None if the files are unchanged.

    For each source, the table metadata records a high-water mark (the latest file modification time) and a digest of
    the files up to it. While the digest matches, only newer files are read. If a file was changed or removed, or a
    load was interrupted, the source rows are compared with the stored rows instead, preserving duplicates.
    """

    table: Table
    spec: TableSpec
    source: str
    files: list[int]
    rows: DataFrame
    missing: DataFrame | None

    @classmethod
    def at(
        cls, path: str, table: Table, spec: TableSpec, repeats_history: bool = False
    ) -> "Delivery":
        """Validate the input at `path` against `spec` and find the rows to load.

        Set `repeats_history` if even a new path may contain rows that are already stored.
        """
        spark = table.spark
        table_version = table.version()
        source = storage.qualify_path(spark, path)
        load_state = table_version.notes.get("deliveries", {})
        watermark, stored_digest = load_state.get(source) or (0, None)

        listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        modified_ms = unix_millis("modificationTime")
        file_hash = xxhash64("path", "length", "modificationTime")
        old_file_hash = when(modified_ms <= watermark, file_hash)
        file_stats = listing.agg(
            F.max(modified_ms), bit_xor(file_hash), bit_xor(old_file_hash)
        )
        new_watermark, digest, old_files_digest = (
            value or 0 for value in file_stats.first()
        )

        source_df = spark.read.parquet(path)
        missing_df = conformed_df = spec.conform(source_df)
        if old_files_digest == stored_digest:
            new_df = source_df.filter(
                col("_metadata.file_modification_time")
                > timestamp_millis(lit(watermark))
            )
            missing_df = spec.conform(new_df) if new_watermark > watermark else None
        elif table_version.paths and (repeats_history or source in load_state):
            missing_df = materialize(
                conformed_df.exceptAll(table.read().select(conformed_df.columns)),
                "missing-rows",
            )
        return cls(
            table, spec, source, [new_watermark, digest], conformed_df, missing_df
        )

    def store(self, df: DataFrame, complete: bool = True) -> None:
        """Append a batch of the missing rows. `complete` marks it as the final batch of the load."""
        load_state = self.table.version().notes.get("deliveries", {}) | {
            self.source: self.files if complete else None
        }
        self.table.append(
            self.spec.conform(df), part=self.spec.month(), deliveries=load_state
        )


def sync_table(
    table: Table,
    df: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
    **metadata
) -> None:
    """Sync `table` with `df`, applying `transform` to add derived columns to new and changed rows only.

    Only data files that contain a changed or deleted row are rewritten. Columns that `transform` does not return are
    null in the upserted rows. `metadata` is recorded only if something changed.
    """
    diff_columns = [key, "_content"]
    row_hash = KeyedRandom(df.columns).bits("content")
    source_df = df.withColumn("_content", row_hash)
    target_df = table.read().withColumn("_content", row_hash)
    combined_df = source_df.select(*diff_columns, lit(1).alias("side")).union(
        target_df.select(*diff_columns, lit(-1))
    )
    diff_df = materialize(
        combined_df.groupBy(*diff_columns)
        .agg(F.sum("side").alias("side"))
        .filter("side != 0"),
        "changes",
    )
    if diff_df.isEmpty():
        return
    changed_keys = diff_df.select(key).distinct()
    target_df = table.read()
    updates = transform(
        df.alias("given").join(
            changed_keys.alias("changed"),
            null_safe_join_condition("given", "changed", [key]),
            "left_semi",
        )
    )
    table.upsert(
        materialize(
            target_df.limit(0).unionByName(updates, allowMissingColumns=True),
            "new-rows",
        ),
        changed_keys,
        **metadata
    )
