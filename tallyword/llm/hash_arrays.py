"""Sharded lookup tables of sorted 64-bit keys. Tasks write the shard files and workers memory-map them."""

import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

from tallyword.llm.arrays import (
    changes,
    factorize,
    first_occurrence_mask,
    hash_columns,
    find_runs,
)
from tallyword.llm.texts import list_array
from tallyword.sources.task_files import locate

_OPEN_SHARDS = 16_384
# Every Nth key is also stored in a sparse index of fence keys, which fits in the CPU cache when the full keys do not.
_KEYS_PER_FENCE = 128


@dataclass(frozen=True)
class ShardedCountTable:
    """Maps keys to rows of `width` counts. `folder` must be a full path accessible to all executors.

    Rows have low cardinality, so they are dictionary-encoded: a shard stores its distinct rows and a row index per key.
    """

    folder: str
    shards: int
    width: int

    def write(
        self, shard: int, keys: np.ndarray, columns: Sequence[np.ndarray]
    ) -> None:
        """Write a shard atomically, so task retries are safe. `keys` must be sorted in ascending order."""
        codes = factorize(hash_columns(columns, len(keys)))
        first_indices = np.flatnonzero(first_occurrence_mask(codes))
        distinct_rows = np.column_stack(
            [column[first_indices] for column in columns]
        ).ravel()
        arrays = {
            "fences": keys[::_KEYS_PER_FENCE],
            "keys": keys,
            "codes": _downcast(codes),
            "rows": _downcast(distinct_rows),
        }
        batch = pa.record_batch(
            {name: list_array(values, [len(values)]) for name, values in arrays.items()}
        )

        filesystem, path = locate(f"{self.folder}/{shard}.arrow")
        filesystem.create_dir(path.rpartition("/")[0])
        temp_path = f"{path}.{uuid4().hex}.draft"
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)
        filesystem.move(temp_path, path)

    def closest(
        self, shards: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each key's longest-prefix match in its shard, and return the XOR with that match and the matched row.

        For an empty shard, the XOR has all bits set.
        """
        order = np.argsort(keys)
        order = order[
            np.argsort(
                shards.astype(np.min_scalar_type(self.shards))[order], kind="stable"
            )
        ]
        shards, keys = shards[order], keys[order]
        diff_bits = np.full(len(keys), np.iinfo(np.uint64).max)
        rows = np.zeros((len(keys), self.width), np.int64)
        for start, count in zip(*find_runs(changes(shards))):
            if arrays := _mmap_shard(f"{self.folder}/{shards[start]}.arrow"):
                (fences, shard_keys, codes, distinct_rows), run = arrays, slice(
                    start, start + count
                )
                insert_idx = _search(fences, shard_keys, keys[run])
                next_xor, prev_xor = (
                    shard_keys.take(i, mode="clip") ^ keys[run]
                    for i in (insert_idx, insert_idx - 1)
                )
                diff_bits[run] = np.minimum(next_xor, prev_xor)
                matched_codes = codes.take(
                    insert_idx - (prev_xor < next_xor), mode="clip"
                )
                rows[run] = distinct_rows.reshape(-1, self.width).take(
                    matched_codes, axis=0
                )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return diff_bits[inverse_order], rows.take(inverse_order, axis=0)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's row, or zeros if it is missing. Assumes sharding by signed key modulo the shard count."""
        codes = factorize(keys)
        distinct_keys = keys[first_occurrence_mask(codes)]
        diff_bits, rows = self.closest(
            distinct_keys.view(np.int64) % self.shards, distinct_keys
        )
        rows[diff_bits != 0] = 0
        return rows.take(codes, axis=0)


def _search(fences: np.ndarray, shard_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's insertion index. The binary search between fences is vectorized to hide memory latency."""
    low = (np.searchsorted(fences, keys) - 1) * _KEYS_PER_FENCE
    step = _KEYS_PER_FENCE
    while step := step // 2:
        low += step * (shard_keys.take(low + step, mode="clip") < keys)
    return (low + 1).clip(0, len(shard_keys))


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


@lru_cache(_OPEN_SHARDS)
def _mmap_shard(file: str) -> list[np.ndarray]:
    """Memory-map a shard's arrays, or return [] if it has no file. Workers on the same host share the mapped pages."""
    filesystem, path = locate(file)
    if filesystem.get_file_info(path).type == fs.FileType.NotFound:
        if (
            filesystem.get_file_info(path.rpartition("/")[0]).type
            == fs.FileType.NotFound
        ):
            raise FileNotFoundError(f"this executor cannot see the folder of {file}")
        return []
    if not isinstance(filesystem, fs.LocalFileSystem):
        path = _ensure_local_file(filesystem, path)
    return [
        column.values.to_numpy()
        for column in pa.ipc.open_file(pa.memory_map(path)).get_batch(0).columns
    ]


def _ensure_local_file(filesystem: fs.FileSystem, path: str) -> str:
    """Cache a remote file in this executor's SparkFiles directory, since only mounted files can be memory-mapped."""
    local_path = os.path.join(
        SparkFiles.getRootDirectory(), f"{sha256(path.encode()).hexdigest()}.arrow"
    )
    if not os.path.exists(local_path):
        temp_path = os.path.abspath(f"{local_path}.{uuid4().hex}.draft")
        fs.copy_files(
            path,
            temp_path,
            source_filesystem=filesystem,
            destination_filesystem=fs.LocalFileSystem(),
        )
        os.replace(temp_path, local_path)
    return local_path
