"""Test BPE merging against the SentencePiece library and encode/decode round trips under BPE dropout."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, xxhash64
from sentencepiece import SentencePieceProcessor

from tallyword.llm import piece_merging
from tallyword.llm.jobs import sampled_pieces
from tallyword.llm.merge_dropout import decode_pieces, encode_pieces
from tallyword.llm.piece_merging import PieceCodec
from tallyword.llm.vocabularies import PIECE_MODEL, read_vocabulary
from tallyword.sources.inputs import read_input
from tests.helpers import make_df, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    corpus,
    make_edge_case_corpus,
    generate_text,
)

FRAGMENTS = [
    " ",
    " " * 70,
    "\n",
    "the",
    "ing",
    "international",
    "a" * 90,
    "=" * 33,
    "é",
    "12",
    "😀",
    "①",
    "<s>",
]
TEXTS = st.lists(
    st.text(max_size=12)
    | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    max_size=4,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_vocabulary(None, PIECE_MODEL))


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(read_vocabulary(None, PIECE_MODEL))


def encode_texts(codec, texts, dropout):
    return codec.encode(pa.array(texts, pa.string()), np.arange(len(texts)), dropout)


@settings(deadline=None)
@given(texts=TEXTS)
def test_ids_match_sentencepiece_without_dropout(codec, library, texts):
    texts = [text.replace("▁", "_") for text in texts]
    assert encode_texts(codec, texts, 0).to_pylist() == [
        library.encode(text) for text in texts
    ]


@settings(deadline=None)
@given(texts=TEXTS, dropout=st.sampled_from([0.1, 0.5, 1.0]))
def test_round_trip_is_lossless_with_dropout(codec, texts, dropout):
    assert codec.decode(encode_texts(codec, texts, dropout)).to_pylist() == [
        text.encode() for text in texts
    ]


def splitmix64(value):
    """Apply one step of SplitMix64."""
    value = (value + 0x9E3779B97F4A7C15) % 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def reference_encode(processor, piece_ids, text, key, dropout):
    """Encode text by repeatedly merging the top-scoring adjacent pair that is in the vocabulary and not dropped out."""
    symbols = list(enumerate(f" {text}" if text else ""))
    salt = splitmix64(key)
    while True:
        candidates = [
            (-processor.get_score(piece_ids[left + right]), i)
            for i, ((offset, left), (_, right)) in enumerate(zip(symbols, symbols[1:]))
            if left + right in piece_ids and left in piece_ids and right in piece_ids
            if splitmix64(
                splitmix64(salt + offset) + piece_ids[left] * 32_001 + piece_ids[right]
            )
            >> 32
            >= dropout * 2**32
        ]
        if not candidates:
            break
        i = min(candidates)[1]
        symbols[i : i + 2] = [(symbols[i][0], symbols[i][1] + symbols[i + 1][1])]
    symbol_pieces = (
        (
            [symbol]
            if symbol in piece_ids
            else [f"<0x{byte:02X}>" for byte in symbol.encode()]
        )
        for _, symbol in symbols
    )
    return [piece_ids[piece] for pieces in symbol_pieces for piece in pieces]


def test_ids_match_sequential_reference_with_dropout(spark, tiny_data, library):
    piece_ids = {
        library.id_to_piece(piece_id).replace("▁", " "): piece_id
        for piece_id in range(len(library))
    }
    short_docs_df = read_input(spark, tiny_data, "documents").filter(
        "length(text) < 700"
    )
    encoded_df = (
        sampled_pieces(spark, tiny_data)
        .join(short_docs_df, "doc_id")
        .select("text", xxhash64(lit(0), "doc_id"), "ids")
    )
    texts, keys, ids = zip(*encoded_df.collect())
    assert [
        reference_encode(library, piece_ids, *text_and_key, 0.1)
        for text_and_key in zip(texts, keys)
    ] == list(ids) and len(ids) > 20


@pytest.mark.parametrize("characters", [1, 5, 64])
def test_chunk_size_does_not_change_ids(codec, monkeypatch, characters):
    texts = [generate_text(1, 60), "", None, "😀① " + "ab" * 100, "x", ""]
    expected = encode_texts(codec, texts, 0.2)
    monkeypatch.setattr(piece_merging, "_CHARACTERS_AT_ONCE", characters)
    assert encode_texts(codec, texts, 0.2) == expected


def test_peak_memory_is_bounded_for_large_text(codec):
    text = generate_text("long", 20_000) * 80
    tracemalloc.start()
    ids = encode_texts(codec, [text], 0.1)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        len(text) > 9e6
        and peak < 15 * len(text)
        and codec.decode(ids)[0].as_py() == text.encode()
    )


def test_heap_and_vectorized_merging_agree(codec, monkeypatch):
    texts = [generate_text(1, 300), "ab" * 200 + " " * 150 + "nation" * 50]
    results = []
    for steps in 0, 3, 10_000:
        monkeypatch.setattr(piece_merging, "_STEPS_TOGETHER", steps)
        results.append(encode_texts(codec, texts, 0.2))
    assert results[0] == results[1] == results[2]


def test_dropout_varies_segmentations_and_matches_sentencepiece_mean_length(
    codec, library
):
    texts = ["an international understanding of segmentation"] * 2000
    actual_ids = encode_texts(codec, texts, 0.1).to_pylist()
    reference_ids = library.encode(texts, enable_sampling=True, alpha=0.1)
    assert sum(map(len, actual_ids)) == pytest.approx(
        sum(map(len, reference_ids)), rel=0.04
    )
    assert len(set(map(tuple, actual_ids))) > 500
    assert len(encode_texts(codec, texts[:1], 1.0)[0]) == len(texts[0]) + 1


def test_encoding_depends_on_seed_but_not_partitioning(spark):
    documents_df = corpus(spark, [generate_text(i) for i in range(12)])
    baseline = collect_sorted(encode_pieces(documents_df, seed=1))
    assert baseline == collect_sorted(
        encode_pieces(documents_df.repartition(5), seed=1)
    )
    assert baseline != collect_sorted(encode_pieces(documents_df, seed=2))


def test_round_trip_handles_edge_cases_and_empty_input(spark):
    encoded_df = encode_pieces(make_edge_case_corpus(spark))
    assert to_multiset(
        decode_pieces(encoded_df, keep=["lossless", "doc_id"])
    ) == to_multiset([(True, *row[:2]) for row in EDGE_CASE_ROWS])
    assert decode_pieces(encode_pieces(corpus(spark, []))).isEmpty()


def test_decode_skips_control_and_invalid_ids_and_replaces_partial_utf8(spark, library):
    word_id = library.piece_to_id("▁word")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        (
            0,
            [
                library.bos_id(),
                word_id,
                None,
                -5,
                10**6,
                lead_byte_id,
                library.eos_id(),
            ],
            "in the way",
        )
    ]
    decoded_df = decode_pieces(
        make_df(spark, "doc_id bigint, ids array<int>, text string", rows)
    )
    assert collect_sorted(decoded_df) == [(0, "word�")]


def test_sentencepiece_decodes_sampled_ids_to_original_text(spark, tiny_data, library):
    rows = (
        sampled_pieces(spark, tiny_data)
        .join(read_input(spark, tiny_data, "documents"), "doc_id")
        .collect()
    )
    assert len(rows) == 200
    assert all(
        row.lossless
        and row.n_tokens == len(row.ids)
        and library.decode(row.ids) == row.text
        for row in rows
    )
