"""Tests for the batch helpers and the block shuffle."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyword.llm.arrays import LookupTable, slice_by_weight
from tallyword.llm.blocks import shuffle_records
from tallyword.llm.components import connected_components
from tallyword.llm.texts import Words
from tests.helpers import make_df


@given(st.lists(st.none() | st.text("aB é\x00\t\n\x0b\x1f ", max_size=40), max_size=6))
def test_words_and_hashes_match_regex_tokenization(texts):
    expected = [
        re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("B", "b"))
        for text in texts
    ]
    words = Words(pa.array(["skipped", *texts], pa.string())[1:], lower=True)
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(actual))
        == len(set(words.hashes()))
        == len(set(zip(actual, words.hashes())))
    )


@given(
    st.dictionaries(st.integers(0, 2**40), st.integers(0, 1000), max_size=200),
    st.lists(st.integers(0, 2**40)),
)
def test_lookup_table_matches_dict(entries, extra_keys):
    keys = [*entries, *extra_keys]
    assert LookupTable(entries)[np.array(keys, np.int64)].tolist() == [
        entries.get(key, -1) for key in keys
    ]


@given(st.lists(st.integers(0, 30)))
def test_slice_by_weight_covers_input_and_splits_at_limit(weights):
    chunks = [
        weights[chunk_slice]
        for chunk_slice in slice_by_weight(np.array(weights, np.int64), 20)
    ]
    assert sum(chunks, []) == weights
    assert all(sum(chunk[:-1]) < 20 for chunk in chunks)


@pytest.mark.parametrize("fan_out", [2048, 4])
def test_single_and_multi_stage_shuffles_route_records_to_their_buckets(spark, fan_out):
    def assign_buckets(batches):
        return (
            batch.append_column("bucket", pa.array(batch["id"].to_numpy() % 37))
            for batch in batches
        )

    def collect_ids(bucket, batches):
        yield {
            "bucket": [bucket],
            "ids": [
                sorted(
                    row_id for batch in batches for row_id in batch["id"].to_pylist()
                )
            ],
        }

    actual = shuffle_records(
        spark.range(1000),
        assign_buckets,
        37,
        collect_ids,
        "bucket int, ids array<bigint>",
        fan_out,
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (bucket, list(range(bucket, 1000, 37))) for bucket in range(37)
    ]


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = np.random.default_rng(0).permutation(40).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (7, 7),
        (2000, 2000),
    ]
    parents = dict(
        connected_components(make_df(spark, "a bigint, b bigint", edges)).collect()
    )
    assert parents == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )
