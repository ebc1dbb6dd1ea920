"""A log-structured table with batch appends, lookup of earlier rows by key, and periodic compaction."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, pmod, xxhash64

from tallyword.operators.partitioning import estimated_bytes
from tallyword.operators.ranking import first_per_group
from tallyword.sources.table import Table


@dataclass(frozen=True)
class KeyedLog:
    """A log whose batches are appended to `table` as is and periodically compacted into hash buckets by `key`.

    Each batch writes only its own rows, and reads only the uncompacted batches and the buckets for its keys, which are
    about `bucket_bytes` each. Compaction is due once the cumulative cost of rereading uncompacted batches exceeds
    `patience` full table scans.
    """

    table: Table
    key: str
    bucket_bytes: int = 32 << 20
    patience: float = 4

    def rows_for(self, batch: DataFrame) -> DataFrame:
        """Return a superset of the stored rows that share a key with `batch`, using bucket pruning."""
        buckets = self.table.version().notes.get("buckets", 1)
        if buckets == 1:
            return self.table.read()
        bucket_ids = {
            str(bucket)
            for (bucket,) in batch.select(self._bucket(buckets)).distinct().collect()
        }
        return self.table.read(parts=bucket_ids.__contains__)

    def recent(self, version: int | None = None) -> DataFrame:
        """Return the rows appended since the last compaction."""
        return self.table.read(version, parts=lambda _: False)

    def newer(self, changes: DataFrame, version_column: str) -> DataFrame:
        """Return the latest change per key by `version_column`, excluding stale and already stored changes.

        The added `replaces` column holds the stored version being superseded, or null for a new key.
        """
        latest_df = first_per_group(changes, [self.key], [desc(version_column)])
        if not self.table.exists():
            return latest_df.withColumn(
                "replaces", lit(None).cast(changes.schema[version_column].dataType)
            )
        existing_df = self.rows_for(changes).join(
            changes.select(self.key).distinct(), self.key, "left_semi"
        )
        max_versions = existing_df.groupBy(self.key).agg(
            F.max(version_column).alias("replaces")
        )
        return latest_df.join(max_versions, self.key, "left").filter(
            isnull("replaces") | (col(version_column) > col("replaces"))
        )

    def compaction_is_due(self) -> bool:
        """Return whether the estimated cost of rereading uncompacted batches justifies calling `compact`."""
        num_batches = self.table.version().whole_folders
        reread_factor = num_batches / 2 / self.patience
        return reread_factor > 1 and reread_factor * estimated_bytes(
            self.recent()
        ) > estimated_bytes(self.table.read())

    def compact(self, retained_df: DataFrame) -> None:
        """Overwrite the table with `retained_df`, bucketed by key."""
        buckets = max(
            1, math.ceil(estimated_bytes(self.table.read()) / self.bucket_bytes)
        )
        self.table.rewrite(
            lambda _: retained_df, part=self._bucket(buckets), buckets=buckets
        )

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(self.key), lit(buckets))
