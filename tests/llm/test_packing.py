"""Tests that sequence packing places each token once, minimizes padding and balances training cost."""

import json
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyword.llm.jobs import packed_pieces
from tallyword.llm.packing import (
    Piece,
    assemble_sequences,
    pack_balanced,
    pack_sequences,
    training_cost,
)
from tallyword.llm.token_ids import TextEncoder, encoder_for
from tallyword.llm.vocabularies import BYTE_TOKENIZER, read_vocabulary
from tallyword.sources.inputs import read_input
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    corpus,
    make_edge_case_corpus,
    generate_text,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "the",
    "é",
    "7",
    ".",
    "😀",
]


@pytest.fixture(scope="module")
def definition():
    return read_vocabulary(None, BYTE_TOKENIZER)


def make_reference_encoder(definition):
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def ids_of(definition):
    return make_reference_encoder(definition)


def assert_contiguous(spans):
    """Assert that (key, start, length) spans run from 0 without gaps or overlaps. Return the total length per key."""
    end_offsets = Counter()
    for key, start, length in sorted(spans):
        assert start == end_offsets[key] and length > 0
        end_offsets[key] += length
    return end_offsets


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none()
        | st.text(max_size=9)
        | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_tokenizer(definition, ids_of, texts):
    ids, counts = encoder_for(definition).encode(pa.array(texts, pa.string()))
    assert ids.tolist() == [token_id for text in texts for token_id in ids_of(text)]
    assert counts.tolist() == [len(ids_of(text)) for text in texts]


def test_other_tokenizers_fall_back_to_full_text_encoding(definition):
    lowercase_definition = json.dumps(
        json.loads(definition) | {"normalizer": {"type": "Lowercase"}}
    ).encode()
    ids, counts = TextEncoder(lowercase_definition).encode(
        pa.array(["İN Capitals", None])
    )
    assert (
        ids.tolist() == make_reference_encoder(lowercase_definition)("İN Capitals")
        and counts[1] == 0
    )


def test_selects_lowest_cost_sequence_with_capacity():
    # With sequences [6] and [4, 3], the second has more tokens but a lower cost, so it gets the length-1 piece.
    pieces = list(pack_balanced([3, 6, 1, 4], capacity=10, model_width=1, slack=0))
    assert pieces == [
        Piece(1, 0, 6, 0, 0),
        Piece(3, 0, 4, 1, 0),
        Piece(0, 0, 3, 1, 4),
        Piece(2, 0, 1, 1, 7),
    ]


@given(st.lists(st.integers(1, 70), max_size=40), st.sampled_from([0, 0.1]))
def test_every_token_is_placed_once(lengths, slack):
    pieces = list(pack_balanced(lengths, 20, 4, slack))
    assert assert_contiguous(piece[:3] for piece in pieces) == dict(enumerate(lengths))
    seq_lengths = assert_contiguous(
        (piece.sequence, piece.offset, piece.length) for piece in pieces
    )
    assert (
        max(seq_lengths.values(), default=0) <= 20
        and len(seq_lengths) < sum(lengths) * (1 + slack) / 20 + 1
    )


def test_cost_variance_is_lower_than_first_fit():
    lengths = (
        np.random.default_rng(0)
        .lognormal(5.5, 0.8, 3000)
        .clip(1, 2000)
        .astype(int)
        .tolist()
    )
    balanced, first_fit = defaultdict(list), []
    for piece in pack_balanced(lengths, 2048, 256, 0.01):
        balanced[piece.sequence].append(piece.length)
    for length in sorted(lengths, reverse=True):
        if not (
            target_seq := next(
                (seq for seq in first_fit if sum(seq) + length <= 2048), []
            )
        ):
            first_fit.append(target_seq)
        target_seq.append(length)
    costs = [
        [training_cost(np.array(seq), 256).sum() for seq in seqs]
        for seqs in (balanced.values(), first_fit[:-1])
    ]
    assert np.std(costs[0]) < 0.7 * np.std(costs[1])


def test_packing_is_partition_independent_and_assembles_into_sequences(spark, ids_of):
    documents = corpus(spark, [generate_text(i % 20, 5 + i % 20) for i in range(60)])
    pieces = pack_sequences(documents, capacity=50, pool_bytes=3000)
    assert to_multiset(pieces) == to_multiset(
        pack_sequences(documents.repartition(7), capacity=50, pool_bytes=3000)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(pieces).collect()
    }
    for piece in pieces.collect():
        assert (
            sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
            == piece.ids
        )


def test_handles_edge_case_rows_and_empty_input(spark, ids_of):
    pieces = pack_sequences(make_edge_case_corpus(spark)).collect()
    actual = [
        (p.doc_id, *token)
        for p in pieces
        for token in enumerate(np.frombuffer(p.ids, "<u4"), p.start)
    ]
    assert to_multiset(actual) == to_multiset(
        [
            (row[0], *token)
            for row in EDGE_CASE_ROWS
            for token in enumerate([*ids_of(row[1]), 1])
        ]
    )
    assert pack_sequences(corpus(spark, [])).isEmpty()


def test_packs_all_document_tokens_with_little_padding(spark, small_data, ids_of):
    ids = {
        row.doc_id: [*ids_of(row.text), 1]
        for row in read_input(spark, small_data, "documents").collect()
    }
    pieces = packed_pieces(spark, small_data).collect()
    for piece in pieces:
        tokens = np.array(ids[piece.doc_id], "<u4")
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(tokens[piece.start :][: piece.length]),
            len(tokens),
        )
    assert assert_contiguous(piece[:3] for piece in pieces) == {
        doc_id: len(tokens) for doc_id, tokens in ids.items()
    }
    seq_lengths = assert_contiguous(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert max(
        seq_lengths.values()
    ) <= 2048 and seq_lengths.total() > 0.985 * 2048 * len(seq_lengths)


def reference_pack(lengths, capacity=2048):
    """Pack greedily, scanning all sequences per piece. Return (document, start, length, sequence, offset) tuples."""
    full_chunks = [
        (key, start)
        for key, length in lengths.items()
        for start in range(0, length - capacity + 1, capacity)
    ]
    pieces = [
        (key, start, capacity, sequence, 0)
        for sequence, (key, start) in enumerate(full_chunks)
    ]
    remainders = {key: length % capacity for key, length in lengths.items()}
    min_sequences = sum(remainders.values()) / capacity
    sequences = [
        [] for _ in range(max(math.ceil(min_sequences), int(1.01 * min_sequences)))
    ]

    def cost(seq_id):
        return sum(length * (6 * 1024 + length) for length in sequences[seq_id])

    while remainder := remainders[key := max(remainders, key=remainders.get)]:
        seq_ids = range(len(sequences))
        emptiest_id = min(
            seq_ids, key=lambda seq_id: (sum(sequences[seq_id]), cost(seq_id))
        )
        target_id = min(
            (i for i in seq_ids if sum(sequences[i]) + remainder <= capacity),
            key=cost,
            default=emptiest_id,
        )
        offset = sum(sequences[target_id])
        sequences[target_id].append(min(remainder, capacity - offset))
        pieces.append(
            (
                key,
                lengths[key] - remainder,
                sequences[target_id][-1],
                len(full_chunks) + target_id,
                offset,
            )
        )
        remainders[key] -= sequences[target_id][-1]
    return pieces


def test_pieces_match_reference_greedy_packer(spark, tiny_data, ids_of):
    ids = {
        row[0]: [*ids_of(row[1]), 1]
        for row in sorted(read_input(spark, tiny_data, "documents").collect())
    }
    expected = [
        (
            key,
            start,
            length,
            zlib.crc32(np.array(ids[key][start : start + length], "<u4")),
            len(ids[key]),
            *placement,
        )
        for key, start, length, *placement in reference_pack(
            {key: len(tokens) for key, tokens in ids.items()}
        )
    ]
    assert to_multiset(packed_pieces(spark, tiny_data).drop("cost")) == to_multiset(
        expected
    )
