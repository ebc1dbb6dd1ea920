"""Test the lattice against brute-force segmentation and the language identifier on held-out texts."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyword.llm import language_id, piece_lattice
from tallyword.llm.jobs import document_languages
from tallyword.llm.language_id import train_language_identifier
from tallyword.llm.piece_lattice import Lattice, PieceTrie
from tallyword.sources.inputs import read_input
from tests.helpers import write_inputs
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    to_multiset,
    corpus,
    make_edge_case_corpus,
    generate_text,
)

TRIE = PieceTrie([" a", "ab", "ba", "aba", " bé", "é", "aaaa"])
LOG_PROBABILITIES = np.log(
    np.random.default_rng(0).dirichlet(np.ones(len(TRIE.pieces)), size=2).T
)


def segmentations(text):
    if not text:
        yield []
    for piece_id, piece in enumerate(TRIE.pieces):
        if text.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(text[len(piece) :]))


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (doc_id, generate_text(doc_id, 60, lang), lang)
        for doc_id in range(10)
        for lang in SYLLABLES
    ]
    return train_language_identifier(corpus(spark, rows))


@settings(deadline=None, max_examples=50)
@given(st.lists(st.text("abéz", min_size=1, max_size=7), min_size=1, max_size=4))
def test_lattice_sums_over_all_segmentations(words):
    lattice = Lattice(pa.array(words), TRIE)
    counts = np.arange(1, len(words) + 1)
    log_likelihoods = []
    piece_counts = np.zeros(len(TRIE.pieces))
    for word, count in zip(words, counts):
        paths = list(segmentations(f" {word}".encode()))
        path_probs = np.exp([LOG_PROBABILITIES[path].sum(axis=0) for path in paths])
        log_likelihoods.append(np.log(path_probs.sum(axis=0)))
        for path, prob in zip(paths, path_probs[:, 0]):
            np.add.at(piece_counts, path, count * prob / path_probs[:, 0].sum())
    assert np.allclose(lattice.log_likelihoods(LOG_PROBABILITIES), log_likelihoods)
    assert np.allclose(
        lattice.expected_counts(LOG_PROBABILITIES[:, 0], counts), piece_counts
    )


def test_long_word_without_split_points_does_not_underflow():
    text = b" " + b"a" * 700
    forward = [0.0]
    for end in range(1, len(text) + 1):
        suffixes = [
            (i, len(piece))
            for i, piece in enumerate(TRIE.pieces)
            if text.endswith(piece, 0, end)
        ]
        forward.append(
            np.logaddexp.reduce(
                [forward[end - size] + LOG_PROBABILITIES[i] for i, size in suffixes]
            )
        )
    assert np.allclose(
        Lattice(pa.array(["a" * 700]), TRIE).log_likelihoods(LOG_PROBABILITIES),
        forward[-1],
    )


@settings(deadline=None, max_examples=50)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["ab", "aaaaa", "abababab", "bé"]), min_size=1, max_size=30
        ),
        min_size=1,
    )
)
def test_blockwise_summation_matches_sequential(words):
    lattice = Lattice(pa.array(map("".join, words)), TRIE)
    counts = np.arange(1, len(words) + 1)

    def compute_stats():
        return lattice.log_likelihoods(LOG_PROBABILITIES), lattice.expected_counts(
            LOG_PROBABILITIES[:, 0], counts
        )

    sequential_stats = compute_stats()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(piece_lattice, "_STEPS_IN_A_ROW", 5)
        assert all(map(np.allclose, compute_stats(), sequential_stats))


def test_very_long_word_is_fully_segmented_in_bounded_steps(monkeypatch):
    original_sweep, steps = piece_lattice._sweep, []

    def sweep_spy(values, edges, log_probabilities):
        steps.append(edges.steps.max())
        original_sweep(values, edges, log_probabilities)

    monkeypatch.setattr(piece_lattice, "_sweep", sweep_spy)
    piece_counts = Lattice(pa.array(["ab" * 100_000]), TRIE).expected_counts(
        LOG_PROBABILITIES[:, 0], np.ones(1)
    )
    assert (
        piece_counts @ list(map(len, TRIE.pieces)) == pytest.approx(200_001)
        and sum(steps) < 5_000
    )


@pytest.mark.parametrize("room", [0, 60, 1 << 20])
def test_word_cache_does_not_change_scores(monkeypatch, room):
    monkeypatch.setattr(language_id, "_REMEMBERED_BYTES", room)
    model = language_id.LanguageIdentifier(
        ["one", "two"], np.zeros(2), LOG_PROBABILITIES, TRIE
    )
    score_cache = language_id._WordScores(2)
    for batch in ("ab bé aaaaa", "z aaaaa ba ab", "ba z", "bé"):
        words = pa.array(batch.split(), pa.large_string())
        assert np.allclose(
            score_cache.of(words, model).T,
            Lattice(words, TRIE).log_likelihoods(LOG_PROBABILITIES),
        )


def test_classifies_unseen_text_in_lowercase_and_uppercase(spark, identifier):
    rows = [
        (0, case(generate_text("unseen", 8, lang)), lang)
        for lang in SYLLABLES
        for case in (str.lower, str.upper)
    ]
    predictions = identifier.predict(corpus(spark, rows), keep=["lang"]).collect()
    assert all(
        row.lang == row.lang_pred and 0.99 < row.score <= 1 for row in predictions
    )


def test_unknown_script_has_low_confidence(spark, identifier):
    assert identifier.predict(corpus(spark, ["語語語語"])).first().score < 0.9


def test_handles_edge_cases_and_empty_input(spark, identifier):
    edge_case_df = make_edge_case_corpus(spark)
    predictions_df = train_language_identifier(edge_case_df, iterations=1).predict(
        edge_case_df, keep=["doc_id", "score"]
    )
    expected = [
        ("en", 1.0) if any(map(str.isalpha, row[1] or "")) else ("und", 0.0)
        for row in EDGE_CASE_ROWS
    ]
    assert to_multiset(predictions_df) == to_multiset(
        [(row[0], *prediction) for row, prediction in zip(EDGE_CASE_ROWS, expected)]
    )
    assert identifier.predict(corpus(spark, [])).isEmpty()
    assert set(
        to_multiset(
            train_language_identifier(corpus(spark, [])).predict(edge_case_df),
            "lang_pred",
            "score",
        )
    ) == {("und", 0.0)}


def test_ties_resolve_to_first_language_alphabetically(spark):
    same_text_df = corpus(spark, [(0, "same", "b"), (1, "same", "a")])
    assert to_multiset(
        train_language_identifier(same_text_df, iterations=1).predict(same_text_df)
    ) == to_multiset([(0, "a", 0.5), (1, "a", 0.5)])


def test_training_excludes_held_out_documents(spark, tmp_path):
    held_out = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(20)]
    languages = ["ru" if is_held_out else "en" for is_held_out in held_out]
    rows = [
        (doc_id, generate_text(doc_id, 30, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]
    predictions = (
        document_languages(spark, write_inputs(tmp_path, documents=rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.held_out, row.lang_pred) for row in predictions] == [
        (is_held_out, "en") for is_held_out in held_out
    ]


def test_accuracy_on_held_out_documents(spark, small_data):
    labelled_df = read_input(spark, small_data, "documents")
    held_out_df = (
        document_languages(spark, small_data)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.99


def test_training_and_scoring_match_brute_force_em(spark):
    training_texts = {"de": "der und der ein das ü", "en": "the and the then an"}
    model = train_language_identifier(
        corpus(spark, [(1, text, lang) for lang, text in training_texts.items()])
    )
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(model.trie.pieces)}

    def list_paths(suffix):
        prefixes = [
            suffix[:end]
            for end in range(1, len(suffix) + 1)
            if suffix[:end] in piece_ids
        ]
        return (
            [
                [piece_ids[prefix], *path]
                for prefix in prefixes
                for path in list_paths(suffix[len(prefix) :])
            ]
            if suffix
            else [[]]
        )

    piece_probs = np.full((2, len(piece_ids)), 1 / len(piece_ids))
    for _ in range(4):
        piece_counts = np.zeros_like(piece_probs)
        for lang_index, text in enumerate(training_texts.values()):
            for paths in (list_paths(f" {word}".encode()) for word in text.split()):
                weights = np.array(
                    [piece_probs[lang_index, path].prod() for path in paths]
                )
                for path, weight in zip(paths, weights / weights.sum()):
                    np.add.at(piece_counts[lang_index], path, weight)
        piece_counts /= piece_counts.sum(axis=1, keepdims=True)
        piece_probs = (
            0.989 * piece_counts
            + 0.01 * piece_counts.mean(axis=0)
            + 0.001 / len(piece_ids)
        )

    texts = ["den", "the und", "an ein", "x", "ü then"]
    expected = []
    for doc_id, text in enumerate(texts):
        word_likelihoods = [
            sum(
                piece_probs[:, path].prod(axis=1)
                for path in list_paths(f" {word}".encode())
            )
            for word in text.split()
        ]
        joint = np.prod(word_likelihoods, axis=0) * [6, 5]
        expected.append(
            (
                doc_id,
                list(training_texts)[joint.argmax()],
                pytest.approx(joint.max() / joint.sum()),
            )
        )
    assert sorted(map(tuple, model.predict(corpus(spark, texts)).collect())) == expected
