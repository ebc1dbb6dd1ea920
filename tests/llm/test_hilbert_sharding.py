"""Tests for Hilbert curve indexing, shard boundaries and file-level data skipping."""

import zlib
from bisect import bisect_left
from collections import Counter
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, greatest, lit

from tallyword.llm.hilbert_sharding import (
    shard_by_hilbert_curve,
    shard_ranges,
    with_hilbert_index,
    write_shards,
)
from tallyword.llm.jobs import hilbert_shards
from tallyword.sources.inputs import read_input
from tests.helpers import make_df, get_executed_plan
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, corpus, make_edge_case_corpus


def assert_balanced_contiguous_shards(sharded_df, num_shards):
    rows = sorted(sharded_df.select("shard", "slot", "curve_index").collect())
    sizes = Counter(row.shard for row in rows)
    assert [row[:2] for row in rows] == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1
    assert all(prev.curve_index <= curr.curve_index for prev, curr in pairwise(rows))


@pytest.mark.parametrize(
    "axes, bits", [("x", 4), ("xy", 1), ("xy", 4), ("xyz", 3), ("wxyz", 2)]
)
def test_curve_visits_each_cell_once_in_unit_steps(spark, axes, bits):
    cells = list(product(range(1 << bits), repeat=len(axes)))
    grid_df = make_df(
        spark, ", ".join(f"{axis} bigint" for axis in axes), cells
    ).withColumn("cell", array(*axes))
    rows = (
        with_hilbert_index(grid_df, list(axes), bits, "index")
        .orderBy("index")
        .collect()
    )
    assert [row["index"] for row in rows] == list(range(len(cells)))
    assert all(
        sum(abs(a - b) for a, b in zip(prev.cell, curr.cell)) == 1
        for prev, curr in pairwise(rows)
    )
    assert max(max(row.cell) for row in rows[: len(cells) >> len(axes)]) < 1 << (
        bits - 1
    )


def test_files_allow_data_skipping_on_every_dimension_regardless_of_scale(
    spark, tmp_path
):
    df = spark.range(1024).selectExpr(
        "id AS doc_id", "exp(id % 32) AS size", "concat('s', id DIV 32 + 10) AS source"
    )
    sharded_df = shard_by_hilbert_curve(df, ["size", "source"], 16)
    assert_balanced_contiguous_shards(sharded_df, 16)
    assert (
        shard_ranges(sharded_df, ["source"])
        .filter("'s20' BETWEEN source.min AND source.max")
        .count()
        == 4
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    size_stats = [
        pq.read_metadata(file).row_group(0).column(1).statistics
        for file in tmp_path.rglob("*.parquet")
    ]
    assert (
        sum(stats.min <= 1 <= stats.max for stats in size_stats) <= len(size_stats) / 3
    )
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 1024


def test_sharding_splits_skewed_cell_and_is_independent_of_partitioning(
    spark, settings
):
    df = spark.range(1000).select(
        col("id").alias("doc_id"), greatest(col("id") % 9, lit(5)).alias("kind")
    )
    sharded_df = shard_by_hilbert_curve(df, ["kind"], 7)
    assert_balanced_contiguous_shards(sharded_df, 7)
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert to_multiset(sharded_df) == to_multiset(
        shard_by_hilbert_curve(df.repartition(5), ["kind"], 7)
    )


def test_sharding_handles_edge_cases_fewer_rows_than_shards_and_empty_input(spark):
    sharded_df = shard_by_hilbert_curve(
        make_edge_case_corpus(spark), ["lang", "n_chars"], 20
    )
    assert_balanced_contiguous_shards(sharded_df, 20)
    assert to_multiset(sharded_df, "doc_id", "text", "rank") == to_multiset(
        [(*row[:2], "in the way") for row in EDGE_CASE_ROWS]
    )
    assert shard_by_hilbert_curve(corpus(spark, []), ["lang"], 4).isEmpty()


def test_shards_documents_without_python_udfs(spark, tiny_data):
    sharded_df = hilbert_shards(spark, tiny_data)
    assert_balanced_contiguous_shards(sharded_df, 16)
    sizes = [
        (row.doc_id, len(row.text.encode()) + 1)
        for row in read_input(spark, tiny_data, "documents").collect()
    ]
    assert to_multiset(sharded_df, "doc_id", "size") == to_multiset(sizes)
    assert not any(
        keyword in get_executed_plan(sharded_df)
        for keyword in ("Python", "Arrow", "RDD")
    )


def decode_hilbert_index(index, num_axes=3, bits=10):
    """Return the cell coordinates for a Hilbert index. This is the inverse of the library's encoding."""
    gray_code = f"{index ^ index >> 1:0{num_axes * bits}b}"
    point = [int(gray_code[axis::num_axes], 2) for axis in range(num_axes)]
    for bit, axis in product(range(1, bits), reversed(range(num_axes))):
        low_mask = (1 << bit) - 1
        if point[axis] >> bit & 1:
            point[0] ^= low_mask
        else:
            swap_mask = (point[0] ^ point[axis]) & low_mask
            point[0], point[axis] = point[0] ^ swap_mask, point[axis] ^ swap_mask
    return point


def test_shards_match_reference_implementation(spark, any_data):
    documents = {
        row.doc_id: row for row in read_input(spark, any_data, "documents").collect()
    }
    contents = {key: (row.text or "").encode() for key, row in documents.items()}
    axis_values = {
        key: (row.lang, row.source, len(contents[key]) + 1)
        for key, row in documents.items()
    }
    nulls_first = {
        key: [(value is not None, value) for value in values]
        for key, values in axis_values.items()
    }
    axes = [sorted(axis) for axis in zip(*nulls_first.values())]

    sharded_rows = sorted(
        hilbert_shards(spark, any_data).collect(),
        key=lambda row: (row.curve_index, row.doc_id),
    )
    expected_shards = [16 * rank // len(documents) for rank in range(len(documents))]
    assert sorted(row.doc_id for row in sharded_rows) == sorted(documents)
    for rank, (key, *row, index) in enumerate(sharded_rows):
        coords = [
            1024 * bisect_left(axis, value) // len(documents)
            for axis, value in zip(axes, nulls_first[key])
        ]
        assert decode_hilbert_index(index) == coords
        slot = rank - expected_shards.index(expected_shards[rank])
        assert row == [
            axis_values[key][2],
            zlib.crc32(contents[key]),
            "rows",
            expected_shards[rank],
            slot,
            None,
        ]
