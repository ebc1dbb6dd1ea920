"""Test ranked search against brute-force scoring and check how effectively its bounds prune candidates."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyword.llm.arrays import lengths_to_offsets
from tallyword.llm.jobs import benchmark_matches
from tallyword.llm.lexical_search import search_documents
from tallyword.llm.norm_buckets import (
    NormBucket,
    SparseVectors,
    bucket_slices,
    find_candidate_queries,
)
from tests.helpers import assert_matches_statement, make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    corpus,
    make_edge_case_corpus,
    generate_text,
)

QUERY_SCHEMA = "query_id bigint, text string"


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_search(documents, queries, k):
    term_counts = [
        (row[0], Counter(tokenize(row[1]))) for row in documents if tokenize(row[1])
    ]
    n_docs = len(term_counts)
    n_tokens = sum(counts.total() for _, counts in term_counts)
    doc_freqs = Counter(term for _, counts in term_counts for term in counts)
    query_terms = defaultdict(set)
    hits = []
    for query_id, text in queries:
        query_terms[query_id].update(tokenize(text))
    for query_id, terms in query_terms.items():
        doc_scores = []
        for doc_id, counts in term_counts:
            length_norm = 50 + 50 * counts.total() * n_docs // n_tokens
            idf = {
                term: int(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
                for term in terms
            }
            score = sum(
                idf[term]
                * (10**9 * counts[term] // (1000 * counts[term] + 20 * length_norm))
                for term in terms
            )
            doc_scores += [(doc_id, score)] * (score > 0)
        doc_scores.sort(key=lambda hit: (-hit[1], hit[0] is not None, hit[0] or 0))
        hits += [
            (query_id, rank, *hit) for rank, hit in enumerate(doc_scores[:k], start=1)
        ]
    return hits


def to_sparse_rows(matrix):
    """Convert matrix rows to sparse vectors, each sorted by descending value."""
    order = np.argsort(-matrix, axis=1)
    values = np.take_along_axis(matrix, order, axis=1)
    return SparseVectors(
        lengths_to_offsets((values > 0).sum(axis=1)),
        order[values > 0],
        values[values > 0],
    )


def test_benchmark_hits_match_brute_force_sql(spark, any_data):
    assert_matches_statement(
        benchmark_matches(spark, any_data), "benchmark_matches", any_data
    )


def test_batching_and_bucketing_preserve_hits_with_many_ties(spark):
    rng = random.Random(0)
    texts = [
        generate_text(rng.randrange(150), rng.choice([1, 3, 10, 40, 200]))
        for _ in range(400)
    ] + [generate_text(7, 10)] * 200
    documents = list(zip(rng.sample(range(10_000), len(texts)), texts))
    queries = [
        (query_id, generate_text(query_id, rng.randint(1, 12)))
        for query_id in range(30)
    ]
    options = {"wave_bytes": 4_000, "band_entries": 300, "bucket_rows": 16}
    hits_df = search_documents(
        corpus(spark, documents), make_df(spark, QUERY_SCHEMA, queries), 5, **options
    )
    assert to_multiset(hits_df) == to_multiset(reference_search(documents, queries, 5))


def test_handles_edge_cases(spark):
    queries = [
        (1, generate_text("twice")),
        (1, "345"),
        (2, None),
        (3, "?!"),
        (None, generate_text("no id", 9)),
        (4, "unheard"),
    ]
    queries += [
        (5, "NAÏVE naïve İΣ 語"),
        (6, "X" * 5_000),
        (7, generate_text("long", 20_000)),
    ]
    hits_df = search_documents(
        make_edge_case_corpus(spark), make_df(spark, QUERY_SCHEMA, queries), 4
    )
    assert to_multiset(hits_df) == to_multiset(
        reference_search(EDGE_CASE_ROWS, queries, 4)
    )


def test_zero_idf_terms_and_empty_inputs_return_no_hits(spark):
    queries_df = make_df(
        spark, QUERY_SCHEMA, [(1, "everywhere"), (2, "everywhere rare")]
    )
    hits_df = search_documents(
        corpus(spark, ["everywhere rare"] + ["everywhere"] * 999), queries_df
    )
    assert to_multiset(hits_df, "query_id", "rank", "doc_id") == to_multiset(
        [(2, 1, 0)]
    )
    assert search_documents(corpus(spark, []), queries_df).isEmpty()
    assert search_documents(corpus(spark, ["text"]), queries_df.limit(0)).isEmpty()


@pytest.mark.parametrize("seed", range(3))
def test_bounds_prune_most_pairs_without_false_negatives(seed):
    rng = np.random.default_rng(seed)
    term_ranks = np.arange(1, 301)
    vectors = (
        rng.random((600, 300)) < rng.random((600, 1)) * 8 / term_ranks
    ) * rng.integers(1, 10**6, (600, 300))
    queries = (rng.random((40, 300)) < 2 / term_ranks) * (
        1 + 1000 * np.log(term_ranks)
    ).astype(np.int64)
    vectors[:, 0] += 1
    products = queries @ vectors.T
    thresholds = np.sort(products, axis=1)[:, -3]
    bucket = NormBucket(to_sparse_rows(vectors), 300)

    hits = [
        hit
        for arrays in bucket.matches(to_sparse_rows(queries), thresholds)
        for hit in zip(*arrays)
    ]
    assert hits == [
        (*pair, products[pair])
        for pair in zip(*np.nonzero(products >= thresholds[:, None]))
    ]
    assert len(
        bucket.survivors(to_sparse_rows(queries), thresholds)[0]
    ) < 0.1 * np.count_nonzero(products)


def test_prunes_low_norm_buckets():
    vectors = to_sparse_rows(
        np.array([[1000, 0], [600, 790], [0, 990], [300, 400], [3, 4]])
    )
    buckets = bucket_slices(vectors, bucket_rows=2)
    assert [(rows.start, rows.stop) for rows in buckets] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 5),
    ]
    queries = to_sparse_rows(np.array([[3, 4], [3, 4]]))
    thresholds = np.array([2_500, 2_501])
    candidates = [
        find_candidate_queries(
            queries, thresholds, vectors.lengths[rows].max()
        ).tolist()
        for rows in buckets
    ]
    assert candidates == [[0, 1], [0, 1], [0], []]
