"""Read shared files incrementally from within a task, for data that is too large to serialize with the task."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame

from tallyword.sources import storage
from tallyword.sources.workspace import working_folder

_STORE_AND_PATH = re.compile(r"([\w+.-]+:(?://[^/]*)?)(.*)", re.DOTALL)
_MAX_CACHED_TEXTS = 1 << 18


def locate(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified path, as in Spark's file listings, to a PyArrow file system and a path within it."""
    base_uri, path = _STORE_AND_PATH.fullmatch(qualified_path).groups()
    file_system, root = fs.FileSystem.from_uri(base_uri.replace("s3a:", "s3:") + "/")
    return file_system, root.rstrip("/") + path


@dataclass(frozen=True)
class SharedRows:
    """A table of any size in shared storage. Only its path is serialized to tasks."""

    path: str

    @classmethod
    def of(cls, df: DataFrame, purpose: str) -> "SharedRows":
        """Write `df` to shared storage. Callers should sort it by the lookup column to enable data skipping."""
        working_dir = working_folder(df.sparkSession, purpose)
        df.write.parquet(working_dir)
        return cls(storage.qualify_path(df.sparkSession, working_dir))

    def matching(self, column: str, keys: Iterable[str]) -> list[dict]:
        """Return the rows whose `column` value is in `keys`. Each worker reads only the keys missing from its cache."""
        keys, cache = sorted(set(keys)), _get_lookup_cache(self.path, column)
        if len(cache) > _MAX_CACHED_TEXTS:
            cache.clear()
        if new_entries := {key: [] for key in keys if key not in cache}:
            for row in (
                self._dataset()
                .to_table(filter=ds.field(column).isin(list(new_entries)))
                .to_pylist()
            ):
                new_entries[row[column]].append(row)
        cache |= new_entries
        return [row for key in keys for row in cache[key]]

    def blocks(self, max_rows: int) -> Iterator[pa.RecordBatch]:
        """Iterate over all rows in batches of at most `max_rows`."""
        return self._dataset().to_batches(
            batch_size=max_rows, batch_readahead=0, fragment_readahead=0
        )

    def _dataset(self) -> ds.Dataset:
        file_system, path = locate(self.path)
        return ds.dataset(path, format="parquet", filesystem=file_system)


@lru_cache(4)
def _get_lookup_cache(path: str, column: str) -> dict[str, list[dict]]:
    return {}
