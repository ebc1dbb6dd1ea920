"""Detect dense key ranges, in which most rows match a given set of keys.

IDs are usually assigned sequentially, so those from one period are clustered, apart from late or reused ones. A range's
two bounds then replace the one or two bytes per key that a Bloom filter would need, leaving only the sparse keys for
the filter (Kraska et al., 2018).
"""

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

_SAMPLE_ROWS, _BLOCK_ROWS = 1 << 16, 32
_MAX_RANGES = 32


def find_dense_ranges(rows: DataFrame, keys: DataFrame, key: str) -> list[tuple]:
    """Return the inclusive bounds of the longest `key` ranges in which at least half of `rows` match `keys`.

    Ranges are estimated from a fixed-size sample, so they can guide a filter but are not exact. Only the key column is
    scanned, and only the sample is shuffled or broadcast. Null keys are excluded.
    """
    row_keys = rows.select(key).dropna()
    fraction = min(1.0, _SAMPLE_ROWS / max(1, row_keys.count()))
    sample = (
        row_keys.sample(fraction, seed=0).limit(2 * _SAMPLE_ROWS).toArrow().sort_by(key)
    )
    if len(sample) < _BLOCK_ROWS:
        return []
    sample_df = broadcast(rows.sparkSession.createDataFrame(sample, row_keys.schema))
    matched_keys = (
        keys.select(col(key).cast(row_keys.schema[key].dataType))
        .join(sample_df, key, "left_semi")
        .distinct()
        .toArrow()
    )
    is_match = pc.is_in(sample[key], matched_keys[key]).to_numpy()

    blocks = is_match[: len(sample) // _BLOCK_ROWS * _BLOCK_ROWS].reshape(
        -1, _BLOCK_ROWS
    )
    edges = (
        np.flatnonzero(np.diff(blocks.mean(axis=1) >= 0.5, prepend=False, append=False))
        * _BLOCK_ROWS
    )
    longest_ranges = sorted(
        edges.reshape(-1, 2).tolist(), key=lambda bounds: bounds[0] - bounds[1]
    )[:_MAX_RANGES]
    return [
        (sample[key][start].as_py(), sample[key][end - 1].as_py())
        for start, end in sorted(longest_ranges)
    ]
