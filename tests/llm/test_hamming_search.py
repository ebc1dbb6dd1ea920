"""Tests that compare multi-index Hamming search with a brute-force scan."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyword.llm.hamming_search import find_nearest_codes, sign_code
from tallyword.llm.jobs import nearest_sign_codes
from tallyword.llm.multi_index import Layout, MultiIndex
from tallyword.operators import tiles
from tests.helpers import apply, assert_matches_statement, make_df, collect_sorted

CODE_SCHEMA = "id bigint, code binary, distance string"


def brute_force_search(corpus, query, k):
    return sorted(
        ((int.from_bytes(code) ^ int.from_bytes(query)).bit_count(), key)
        for key, code in corpus
    )[:k]


@settings(deadline=None, max_examples=50)
@given(
    st.integers(1, 300),
    st.integers(1, 17),
    st.integers(1, 12),
    st.sampled_from([2, 256]),
    st.integers(0, 99),
)
def test_index_matches_brute_force_search(num_rows, width, k, num_byte_values, seed):
    rng = np.random.default_rng(seed)
    codes, queries = rng.integers(
        num_byte_values, size=(num_rows, width), dtype=np.uint8
    ), rng.bytes(5 * width)
    queries = np.frombuffer(queries, np.uint8).reshape(5, width)
    _, hit_ids, distances = MultiIndex(codes).nearest(queries, k)
    corpus = list(enumerate(map(bytes, codes)))
    assert list(zip(distances, hit_ids)) == [
        hit for query in queries for hit in brute_force_search(corpus, bytes(query), k)
    ]


def test_finds_close_neighbours_without_scanning_most_codes():
    codes = np.random.default_rng(0).integers(256, size=(20_000, 8), dtype=np.uint8)
    index = MultiIndex(codes)
    _, hit_ids, distances = index.nearest(
        codes[:50] ^ np.array([1, 0, 4, 0, 0, 16, 0, 128], np.uint8), 1
    )
    assert hit_ids.tolist() == list(range(50)) and set(distances) == {4}
    assert index.verified < 0.01 * 50 * len(codes)


@settings(deadline=None, max_examples=25)
@given(
    st.integers(1, 5),
    st.sampled_from([(40, 1), (40, 4), (40, 999), (1 << 20, 1 << 12)]),
    st.integers(0, 99),
)
def test_cell_search_finds_each_row_within_threshold_once_by_expected_radius(
    width, rows_and_cells, seed
):
    rng = np.random.default_rng(seed)
    layout = Layout.of(8 * width, *rows_and_cells)
    codes = rng.integers(256, size=(20, width), dtype=np.uint8)
    thresholds = rng.integers(8 * width + 1, size=1)
    hits = []
    for table, cells in enumerate(layout.cells(codes).T):
        for cell_rows in (np.flatnonzero(cells == cell) for cell in np.unique(cells)):
            index = MultiIndex(codes[cell_rows], layout)
            for radius in range(thresholds[0] // layout.tables + 1):
                _, hit_rows, distances = index.found_at(
                    codes[:1], len(codes), table, radius, thresholds
                )
                assert all(distances >= radius * layout.tables)
                hits.extend(zip(distances, cell_rows[hit_rows]))
    brute_force_hits = brute_force_search(
        enumerate(map(bytes, codes)), bytes(codes[0]), len(codes)
    )
    assert sorted(hits) == [hit for hit in brute_force_hits if hit[0] <= thresholds[0]]


def test_layout_for_billions_of_rows_preserves_all_segment_bits():
    layout = Layout.of(64, 10**10, 20_000)
    all_ones = np.full((1, 8), 255, np.uint8)
    assert (
        layout == Layout((32, 32), 15)
        and layout.cut(all_ones).tolist() == [[2**32 - 1]] * 2
    )
    assert layout.cells(all_ones).tolist() == [[2**15 - 1, 2**16 - 1]]


def test_shuffle_volume_scales_roughly_linearly_with_input_size(spark, monkeypatch):
    original_in_groups = tiles.in_groups
    shuffled_rows = {}

    def in_groups_spy(df, *keys):
        shuffled_rows[size] = shuffled_rows.get(size, 0) + df.count()
        return original_in_groups(df, *keys)

    monkeypatch.setattr(tiles, "in_groups", in_groups_spy)
    for size in (2_000, 8_000):
        rng = np.random.default_rng(size)
        codes = rng.integers(1 << 62, size=size // 5).repeat(5) ^ 1 << rng.integers(
            62, size=size
        )
        corpus = [(key, int(code).to_bytes(8)) for key, code in enumerate(codes)]
        input_dfs = make_df(spark, CODE_SCHEMA, corpus), make_df(
            spark, CODE_SCHEMA, corpus[::20]
        )
        hits = collect_sorted(
            find_nearest_codes(*input_dfs, 5, shard_rows=250, block_rows=50)
        )
        expected_ids = np.argsort(
            np.bitwise_count(codes[::20, None] ^ codes), kind="stable"
        )[:, :5]
        assert [key for _, _, key, _ in hits] == expected_ids.ravel().tolist()
    assert shuffled_rows[8_000] < 5 * shuffled_rows[2_000]


def test_cell_search_handles_fewer_than_k_rows_and_multiple_codes_per_query(spark):
    corpus_df = make_df(
        spark,
        CODE_SCHEMA,
        [(2, b"\x0f"), (2, b"\x0f"), (1, b"\xf0"), (None, b"\x0f"), (3, None)],
    )
    queries_df = make_df(
        spark, CODE_SCHEMA, [(7, b"\x0f"), (8, b"\x0e"), (8, b"\xf3"), (9, b"")]
    )
    expected = [(7, 1, 2, 0), (7, 2, 1, 8), (8, 1, 2, 1), (8, 2, 1, 2), (8, 3, 2, 6)]
    assert [
        collect_sorted(find_nearest_codes(corpus_df, queries_df, 3, shard_rows))
        for shard_rows in (1, 9)
    ] == [expected, expected]


def test_search_across_shards_and_blocks_handles_skewed_codes(spark):
    rng = np.random.default_rng(1)
    corpus = [(key, b"hot" if key % 3 == 0 else rng.bytes(3)) for key in range(600)]
    hits_df = find_nearest_codes(
        make_df(spark, CODE_SCHEMA, corpus),
        make_df(spark, CODE_SCHEMA, corpus[::20]),
        4,
        shard_rows=99,
        block_rows=9,
    )
    assert collect_sorted(hits_df) == [
        (query_id, rank, key, distance)
        for query_id, code in corpus[::20]
        for rank, (distance, key) in enumerate(
            brute_force_search(corpus, code, 4), start=1
        )
    ]


def test_search_handles_nulls_duplicates_and_small_or_empty_input(spark):
    df = make_df(
        spark,
        CODE_SCHEMA,
        [
            (2, b"\x0f"),
            (2, b"\x0f"),
            (1, b"\xf0"),
            (None, b"\x0f"),
            (3, None),
            (4, b""),
        ],
    )
    assert collect_sorted(find_nearest_codes(df, df)) == [
        (1, 1, 1, 0),
        (1, 2, 2, 8),
        (2, 1, 2, 0),
        (2, 2, 1, 8),
    ]
    assert (
        find_nearest_codes(df.limit(0), df).isEmpty()
        and find_nearest_codes(df, df.limit(0)).isEmpty()
    )
    with pytest.raises(ValueError, match="length"):
        find_nearest_codes(df, make_df(spark, CODE_SCHEMA, [(1, b"long")]))


def test_sign_code_packs_signs_into_bits(spark):
    vectors = [
        [1.0, -1.0, 0.0, None, float("nan"), 2.0, 2.0, 2.0, 0.5],
        [1.0],
        [],
        None,
    ]
    codes = apply(spark, lambda vector: sign_code(vector, 9), vectors, "array<float>")
    assert codes == [b"\x87\x80", b"\x80\x00", None, None]


def test_search_has_full_recall_on_embeddings(spark, any_data):
    assert_matches_statement(
        nearest_sign_codes(spark, any_data), "nearest_sign_codes", any_data
    )
