"""Tests for Huffman codes against exhaustive search and token files against the tokenizer. Corruption is simulated."""

import heapq
import zlib
from itertools import accumulate, combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyword.llm.huffman import CanonicalCode, limited_code_lengths
from tallyword.llm.jobs import stored_tokens
from tallyword.llm.token_files import TokenFile, TokenFileWriter
from tallyword.llm.token_ids import encoder_for
from tallyword.llm.token_store import TokenStore
from tallyword.llm.vocabularies import WORD_TOKENIZER, read_vocabulary
from tallyword.sources.inputs import read_input
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    corpus,
    make_edge_case_corpus,
    generate_text,
)
from tests.llm.test_packing import FRAGMENTS, make_reference_encoder

PARTS = [*FRAGMENTS, "\x01", " \x01 a", "́", "J̌", "İ", "Σ", "\r\n", "<|endoftext|>"]


@pytest.fixture(scope="module")
def definition():
    return read_vocabulary(None, WORD_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(definition):
    return make_reference_encoder(definition)


def reference_token_store(rows, encode):
    """Return the expected (doc_id, start, n_tokens, token ID bytes) for each row, in storage order."""
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            row[0] is not None,
            row[0] or 0,
            zlib.crc32((row[1] or "").encode()),
        ),
    )
    encoded = [np.array([*encode(row[1]), 1], "<u4") for row in sorted_rows]
    starts = accumulate(map(len, encoded), initial=0)
    return [
        (row[0], start, len(ids), ids.tobytes())
        for row, start, ids in zip(sorted_rows, starts, encoded)
    ]


def serialize_documents(documents, block_tokens, start=0):
    sink = pa.BufferOutputStream()
    counts = np.bincount(np.concatenate(documents))
    writer = TokenFileWriter(
        sink, CanonicalCode(limited_code_lengths(counts, 12)), start, block_tokens
    )
    for doc_id, ids in enumerate(documents):
        writer.write(pa.array([doc_id]), np.array([len(ids)]), np.array(ids))
    writer.finish()
    return sink.getvalue().to_pybytes()


@settings(deadline=None)
@given(
    counts=st.lists(st.integers(1, 4) | st.integers(1, 10**12), min_size=2, max_size=8),
    max_bits=st.integers(3, 6),
)
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = limited_code_lengths(np.array([0, *counts]), max_bits).tolist()
    choices = combinations_with_replacement(range(1, max_bits + 1), len(counts))
    sizes = (
        np.dot(choice, sorted(counts)[::-1])
        for choice in choices
        if sum(0.5**bits for bits in choice) <= 1
    )
    assert (
        lengths[0] == 0
        and max(lengths) <= max_bits
        and sum(0.5**bits for bits in lengths[1:]) == 1
    )
    assert np.dot(lengths[1:], counts) == min(sizes)


def test_loose_length_limit_matches_huffman_size_and_infeasible_limit_raises():
    counts = np.random.default_rng(0).integers(1, 1000, 500)
    heap, huffman_bits = sorted(counts.tolist()), 0
    while len(heap) > 1:
        huffman_bits += (merged := heapq.heappop(heap) + heapq.heappop(heap))
        heapq.heappush(heap, merged)
    assert limited_code_lengths(counts, 24) @ counts == huffman_bits
    with pytest.raises(ValueError, match="500 symbols"):
        limited_code_lengths(counts, 8)


def test_codes_are_canonical():
    data, offsets = CanonicalCode(np.array([2, 1, 0, 3, 3], np.uint8)).encode(
        np.array([0, 1, 3, 4])
    )
    assert (
        "".join(f"{byte:08b}" for byte in data)
        == "10" + "0" + "110" + "111" + "0000000"
    )
    assert offsets.tolist() == [0, 2, 3, 6, 9]


def test_max_length_codes_decode_at_every_bit_offset():
    code = CanonicalCode(limited_code_lengths(2 ** np.arange(40), 24))
    symbols = np.random.default_rng(0).integers(40, size=5_000)
    data, offsets = code.encode(symbols, first_bit=7)
    assert code.lengths.max() == 24
    assert np.array_equal(code.decode(data, offsets[:-1:50], 50).ravel(), symbols)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.integers(0, 300), min_size=1), min_size=1, max_size=6),
    st.integers(1, 9),
    st.data(),
)
def test_any_token_range_round_trips(documents, block_tokens, data):
    file = TokenFile(
        pa.BufferReader(serialize_documents(documents, block_tokens, start=100))
    )
    ids = np.concatenate(documents)
    start, end = sorted(
        data.draw(st.tuples(st.integers(0, len(ids)), st.integers(0, len(ids))))
    )
    assert np.array_equal(file.ids(100 + start, 100 + end), ids[start:end])
    assert np.array_equal(
        np.concatenate([decoded_ids for _, decoded_ids in file.read_documents()]), ids
    )


def test_corruption_is_detected_and_isolated_to_its_block():
    ids = np.random.default_rng(0).zipf(1.5, 200_000) % 3_000
    content = serialize_documents([ids], 64)
    corrupt_file = TokenFile(pa.BufferReader(bytes([content[0] ^ 0xFF]) + content[1:]))
    assert np.array_equal(corrupt_file.ids(64, len(ids)), ids[64:])
    with pytest.raises(ValueError, match="ids in this token file are damaged"):
        list(corrupt_file.read_documents())
    with pytest.raises(ValueError, match="not a complete token file"):
        TokenFile(pa.BufferReader(content[:-1]))
    with pytest.raises(ValueError, match="tables of this token file are damaged"):
        TokenFile(
            pa.BufferReader(content[:-100] + bytes([content[-100] ^ 1]) + content[-99:])
        )


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.text(max_size=9) | st.lists(st.sampled_from(PARTS)).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_tokenizer(definition, ids_of, texts):
    ids, counts = encoder_for(definition).encode(pa.array(texts, pa.string()))
    assert ids.tolist() == [token_id for text in texts for token_id in ids_of(text)]
    assert counts.tolist() == [len(ids_of(text)) for text in texts]


def test_stored_tokens_match_tokenizer(spark, any_data, ids_of):
    expected = reference_token_store(
        read_input(spark, any_data, "documents").collect(), ids_of
    )
    assert to_multiset(stored_tokens(spark, any_data)) == to_multiset(
        [(*row[:3], zlib.crc32(row[3])) for row in expected]
    )


def test_handles_edge_case_rows_and_empty_input(spark, ids_of):
    assert to_multiset(
        TokenStore.write(make_edge_case_corpus(spark)).documents()
    ) == to_multiset(reference_token_store(EDGE_CASE_ROWS, ids_of))
    eos_only_store = TokenStore.write(corpus(spark, [None, ""]))
    assert eos_only_store.window(0, 5).tolist() == [1, 1]
    assert TokenStore.write(corpus(spark, [])).documents().isEmpty()


def test_multi_file_store_shares_near_entropy_code_and_ignores_orphan_files(
    spark, settings, tmp_path, ids_of
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rows = [(i * 37 % 200, generate_text(i)) for i in range(200)] + [
        (50, generate_text("copied"))
    ] * 100
    expected = reference_token_store(rows, ids_of)
    stream = np.frombuffer(b"".join(row[3] for row in expected), "<u4")
    TokenStore.write(
        corpus(spark, rows).repartition(6),
        str(tmp_path),
        block_tokens=100,
        file_tokens=5_000,
    )
    paths = sorted(Path(tmp_path).glob("*.tokens"))
    (tmp_path / "00000000000000000000-lost.tokens").write_bytes(b"half a file")

    store = TokenStore(spark, str(tmp_path))
    assert to_multiset(store.documents()) == to_multiset(expected)
    assert np.array_equal(store.window(4_321, 12_000), stream[4_321:16_321])
    [lengths] = {
        TokenFile(pa.OSFile(str(path))).code.lengths.tobytes() for path in paths
    }
    entropy = -np.log2(np.bincount(stream)[stream] / len(stream)).mean()
    assert (
        len(paths) > 10
        and entropy <= np.frombuffer(lengths, np.uint8)[stream].mean() < entropy + 0.1
    )
    with pytest.raises(FileExistsError):
        TokenStore.write(corpus(spark, rows), str(tmp_path))


def test_sequences_span_document_and_file_boundaries(spark, ids_of):
    rows = [
        (doc_id, generate_text(doc_id, words=doc_id % 7 * 9) or None)
        for doc_id in range(30)
    ]
    stream = b"".join(row[3] for row in reference_token_store(rows, ids_of))
    store = TokenStore.write(corpus(spark, rows), block_tokens=16, file_tokens=300)
    assert store.files().count() > 4
    for length in 1, 50, 1_000:
        expected = [
            stream[start : start + 4 * length]
            for start in range(0, len(stream), 4 * length)
        ]
        assert to_multiset(store.sequences(length)) == to_multiset(
            list(enumerate(expected))
        )
    assert TokenStore.write(corpus(spark, [])).sequences(8).isEmpty()
