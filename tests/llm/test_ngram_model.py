"""Test the sharded Kneser-Ney model against an in-memory reference implementation."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs

from tallyword.llm import hash_arrays
from tallyword.llm.jobs import document_perplexity
from tallyword.llm.ngram_counting import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    train_ngram_model,
)
from tallyword.llm.ngram_model import token_hashes
from tests.helpers import assert_matches_statement
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    corpus,
    make_edge_case_corpus,
    generate_text,
)

END = b" "
TRAINING = [generate_text(i % 45, 60) for i in range(50)] + [
    f"of the {generate_text(i, 4)} of the" for i in range(90)
]


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order, self.levels = order, []
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            counts_by_context, lower_order_counts, histogram = (
                defaultdict(dict),
                Counter(),
                Counter(counts.values()),
            )
            for ngram, count in counts.items():
                counts_by_context[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += (
                    count if length > 2 and ngram[1] == END else 1
                )
            discounts = [
                0,
                *estimate_discounts([histogram[count] for count in range(1, 5)]),
            ]
            context_totals = {
                context: (
                    sum(token_counts.values()),
                    sum(discounts[min(count, 3)] for count in token_counts.values()),
                )
                for context, token_counts in counts_by_context.items()
            }
            self.levels.insert(0, (counts, context_totals, discounts))
            counts = lower_order_counts

    def grams(self, text):
        tokens = (
            [END] * (self.order - 1)
            + re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
            + [END]
        )
        return zip(*(tokens[shift:] for shift in range(self.order)))

    def probability(self, ngram):
        prob = 1 / (len(self.levels[0][0]) + 1)
        for length, (counts, context_totals, discounts) in enumerate(
            self.levels, start=1
        ):
            if ngram[-length:-1] in context_totals:
                (total, backoff_mass), count = (
                    context_totals[ngram[-length:-1]],
                    counts[ngram[-length:]],
                )
                prob = (count - discounts[min(count, 3)] + backoff_mass * prob) / total
        return prob

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def assert_scores_match(model, reference_model, documents_df):
    """Assert scores match the reference, whether workers memory-map the whole model or n-grams are shuffled by shard."""
    mapped_rows, shuffled_rows = (
        model.score(documents_df, ["text"], max_mapped).collect()
        for max_mapped in (model.ngrams, 0)
    )
    assert to_multiset([row[:4] for row in mapped_rows]) == to_multiset(
        [row[:4] for row in shuffled_rows]
    )
    assert len(mapped_rows) == documents_df.count()
    for row in mapped_rows + shuffled_rows:
        assert row.score == pytest.approx(reference_model.score(row.text), rel=1e-9)
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


@pytest.fixture(scope="module")
def sharded(spark):
    """Train a model with many small shards so that frequent contexts are split across them."""
    return train_ngram_model(corpus(spark, TRAINING).repartition(3), shard_entries=200)


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([60, 20, 10, 5]) == pytest.approx((0.6, 1.1, 1.8))
    assert (
        estimate_discounts([60, 20, 0, 5])
        == estimate_discounts([60, 1, 50, 5])
        == FALLBACK_DISCOUNTS
    )


def test_sharding_does_not_change_scores(spark, sharded):
    texts = [*TRAINING[::9], generate_text("unseen"), "OF THE never seen of the"]
    assert_scores_match(sharded, ReferenceNgramModel(TRAINING, 3), corpus(spark, texts))


@pytest.mark.parametrize("order", [1, 4])
def test_non_default_orders_match_reference(spark, order):
    model = train_ngram_model(corpus(spark, TRAINING), order)
    assert_scores_match(
        model,
        ReferenceNgramModel(TRAINING, order),
        corpus(spark, [*TRAINING[::9], generate_text("unseen")]),
    )


@pytest.mark.parametrize("context", ["of the", "never of", "never seen"])
def test_conditional_probabilities_sum_to_one(sharded, context):
    def get_token_ids(texts):
        return sharded.vocabulary.table.get(token_hashes(pa.array(texts))[0])[:, 0]

    next_tokens = np.unique(get_token_ids([*TRAINING, "unknown"]))
    ngrams = [
        *(np.full(len(next_tokens), token) for token in get_token_ids([context])[:2]),
        next_tokens,
    ]
    probs = np.full(len(next_tokens), 1 / (sharded.vocabulary.size + 1))
    for order, level in enumerate(sharded.levels, start=1):
        probs = level.interpolate(ngrams[-order:], probs, sharded.vocabulary)
        assert probs.sum() == pytest.approx(1)


def test_handles_edge_cases_and_empty_input(spark):
    edge_case_df = make_edge_case_corpus(spark)
    assert_scores_match(
        train_ngram_model(edge_case_df),
        ReferenceNgramModel([row[1] for row in EDGE_CASE_ROWS], 3),
        edge_case_df,
    )
    empty_model = train_ngram_model(corpus(spark, []))
    assert set(
        to_multiset(empty_model.score(edge_case_df), "n_known", "base_score", "score")
    ) == {(0, 0.0, 0.0)}
    assert empty_model.score(corpus(spark, [])).isEmpty()


def test_training_raises_if_model_dir_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        train_ngram_model(corpus(spark, TRAINING), model_dir=str(tmp_path))


@pytest.mark.parametrize("size", [1, 127, 128, 129, 1000])
def test_lookup_finds_stored_keys_and_returns_zero_for_missing_keys(tmp_path, size):
    table = hash_arrays.ShardedCountTable(f"file:{tmp_path}", shards=1, width=1)
    keys = 2 + 2 * np.arange(size, dtype=np.uint64)
    table.write(0, keys, [keys])
    lookup_keys = np.arange(2 * size + 5, dtype=np.uint64)
    assert (
        table.get(lookup_keys).ravel().tolist()
        == (lookup_keys * np.isin(lookup_keys, keys)).tolist()
    )


def test_remote_shards_are_fetched_once_and_memory_mapped(tmp_path, monkeypatch):
    store = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(
        hash_arrays, "locate", lambda path: (store, path.removeprefix("store://"))
    )
    monkeypatch.setattr(
        hash_arrays.SparkFiles, "getRootDirectory", lambda: str(tmp_path)
    )
    table = hash_arrays.ShardedCountTable("store://counts", shards=2, width=1)
    table.write(0, np.array([2, 8], np.uint64), [np.array([70_000, 1])])
    assert table.get(np.array([8, 2, 4, 3, 8], np.uint64)).ravel().tolist() == [
        1,
        70_000,
        0,
        0,
        1,
    ]
    assert len(list(tmp_path.glob("*.arrow"))) == 1


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, small_data):
    scores = document_perplexity(spark, small_data).toArrow()
    assert_matches_statement(scores, "unigram_scores", small_data)
    held_out = scores.filter(scores["held_out"])
    assert np.sum(held_out["score"]) > np.sum(held_out["base_score"])
