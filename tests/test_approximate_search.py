"""Tests for approximate nearest neighbor search against brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from tallyword.functions.vectors import pack_vectors, l2_normalize, unpack_unit_vectors
from tallyword.operators.approximate import (
    RecallEstimate,
    approximate_nearest_neighbors,
    measure_recall,
)
from tallyword.operators.coded_index import CodedIndex
from tallyword.operators.nearest import ExclusionKeys
from tallyword.operators.product_codes import ProductQuantizer
from tallyword.plans.corpus import books
from tallyword.sources.inputs import read_input
from tallyword.sources.table import Table
from tests.helpers import make_df, hash_embedding, collect_sorted, stage, write_inputs
from tests.test_retrieval import INVALID_VECTORS, book_pages, make_vector_df


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_recall(similarities, cosines):
    """Return recall@3: the fraction of hits at least as similar as their query's true third-nearest neighbor."""
    return np.mean(
        np.reshape(similarities, (-1, 3)) >= np.sort(cosines)[:, [-3]] - 1e-6
    )


def embed_pages(data_dir):
    return {
        key: vector
        for key, text in sorted(book_pages(data_dir).items())
        if (vector := hash_embedding(text)) is not None
    }


def test_product_quantization_is_compact_accurate_and_batch_independent():
    vectors = unit(
        np.random.default_rng(0).normal(size=(2_000, 20))
        @ np.random.default_rng(1).normal(size=(20, 261))
    )
    quantizer = ProductQuantizer.fit(vectors[:1_000])
    codes = quantizer.encode(vectors[1_000:])
    queries = quantizer.as_questions(vectors[:50])
    estimates = quantizer.estimate(queries, codes)
    assert (
        codes.shape == (1_000, 33)
        and np.abs(estimates - vectors[:50] @ vectors[1_000:].T).mean() < 0.05
    )
    assert np.array_equal(quantizer.encode(vectors[1_007:1_010]), codes[7:10])
    assert np.array_equal(
        quantizer.estimate(queries[3:4], codes[7:10]), estimates[3:4, 7:10]
    )


@pytest.mark.parametrize("usable", [0, 2])
def test_returns_all_valid_rows_when_fewer_than_k(spark, usable):
    corpus = make_vector_df(spark, "row", np.eye(4)[:usable].tolist() + INVALID_VECTORS)
    result = approximate_nearest_neighbors(
        make_vector_df(spark, "question", [[1.0, 2.0, 0.0, 0.0]]), corpus, 3, 4
    )
    assert (
        collect_sorted(result.hits, "hit_rank", "row") == [(1, 1), (2, 0)][:usable]
        and result.recall.share == 1
    )


def test_tiling_an_oversized_cell_preserves_hits(spark):
    rng = np.random.default_rng(5)
    corpus = make_vector_df(
        spark, "row", [[1.0, 0, 0, 0]] * 100 + rng.normal(size=(200, 4)).tolist()
    )
    queries = make_vector_df(spark, "question", rng.normal(size=(50, 4)).tolist())
    untiled, tiled = (
        approximate_nearest_neighbors(queries, corpus, 3, 4, block_values=size).hits
        for size in (1 << 20, 40)
    )
    assert (
        collect_sorted(tiled.drop("similarity"))
        == collect_sorted(untiled.drop("similarity"))
        and untiled.count() == 150
    )


def test_recursively_splitting_oversized_cells_preserves_recall(spark):
    rng = np.random.default_rng(7)
    corpus_vectors = np.vstack(
        [
            rng.normal(size=(1_000, 4)),
            1 + rng.normal(size=(1_000, 4)) / 50,
            np.ones((1_000, 4)),
        ]
    )
    query_vectors = np.vstack([np.ones((1, 4)), corpus_vectors[:2_000:20]])
    corpus = make_vector_df(spark, "row", corpus_vectors.tolist() + INVALID_VECTORS)
    queries = make_vector_df(spark, "question", query_vectors.tolist())
    hits = collect_sorted(
        approximate_nearest_neighbors(queries, corpus, 3, 4, cell_rows=8).hits
    )

    assert [hit[:2] for hit in hits] == [
        (query, rank) for query in range(len(query_vectors)) for rank in (1, 2, 3)
    ]
    assert len({(query, row) for query, _, row, _ in hits}) == len(hits)
    assert [
        similarity for _, rank, _, similarity in hits if rank == 1
    ] == pytest.approx([1] * len(query_vectors))
    cosines = unit(query_vectors) @ unit(corpus_vectors).T
    assert sum(hit[-1] for hit in hits) > 0.999 * np.sort(cosines)[:, -3:].sum()
    assert compute_recall([hit[-1] for hit in hits], cosines) >= 0.9


def test_search_tunes_on_sample_then_runs_all_queries_once(
    spark, tmp_path, monkeypatch
):
    corpus_vectors, query_vectors = (
        np.random.default_rng(n).normal(size=(n, 300)) for n in (3_000, 1_700)
    )
    corpus = make_vector_df(spark, "row", corpus_vectors.tolist())
    queries = make_vector_df(spark, "question", query_vectors.tolist())
    original_search = CodedIndex.search
    query_counts = []
    monkeypatch.setattr(
        CodedIndex,
        "search",
        lambda *args: query_counts.append(args[2]) or original_search(*args),
    )

    def measure_search_recall(min_recall):
        query_counts.clear()
        result = approximate_nearest_neighbors(
            queries,
            corpus,
            3,
            300,
            min_recall,
            None,
            str(tmp_path),
            measured_questions=100,
        )
        return compute_recall(
            [hit[-1] for hit in collect_sorted(result.hits)],
            unit(query_vectors) @ unit(corpus_vectors).T,
        )

    assert measure_search_recall(0) < 0.9
    index_files = sorted(tmp_path.rglob("*"))
    assert (
        0.9 <= measure_search_recall(0.9) < 1
        and sorted(tmp_path.rglob("*")) == index_files
    )
    assert query_counts[-3:] == [100, 100, 1_700]


@pytest.mark.parametrize("width", [3, 33, 768])
def test_vector_packing_omits_zeros_and_is_lossless(width):
    rng = np.random.default_rng(width)
    matrix = np.tril(rng.normal(size=(width + 1, width)), -1).astype(np.float32)
    table = pa.table({"embedding": pack_vectors(matrix)})
    assert (
        len(table["embedding"][1].as_py()) <= width / 8 + 8
        and len(table["embedding"][-1].as_py()) == 4 * width
    )
    for row_slice in slice(None), slice(2, None), slice(0):
        assert np.array_equal(
            unpack_unit_vectors(table[row_slice], width),
            l2_normalize(matrix[row_slice]),
        )


def test_large_out_of_distribution_query_set_uses_small_shortlist(spark, monkeypatch):
    rng = np.random.default_rng(11)
    corpus_vectors = rng.normal(size=(4_000, 64))
    query_vectors = (
        rng.normal(size=(20, 64)).repeat(100, axis=0) + rng.normal(size=(2_000, 64)) / 2
    )
    corpus_vectors[-500:] = query_vectors[0]
    corpus = make_vector_df(spark, "row", corpus_vectors.tolist() + INVALID_VECTORS)
    queries = make_vector_df(
        spark, "question", query_vectors.tolist() + INVALID_VECTORS
    )
    monkeypatch.delattr(CodedIndex, "search")

    result = approximate_nearest_neighbors(queries, corpus, 3, 64, many_pairs=1 << 20)
    hits = collect_sorted(result.hits)
    cosines = unit(query_vectors) @ unit(corpus_vectors).T
    assert [hit[:2] for hit in hits] == [
        (query, rank) for query in range(len(query_vectors)) for rank in (1, 2, 3)
    ]
    assert [hit[-1] for hit in hits] == pytest.approx(
        [cosines[query, row] for query, _, row, _ in hits]
    )
    assert [row for _, _, row, _ in hits[:3]] == [3_500, 3_501, 3_502]
    assert (
        0.9
        <= compute_recall([hit[-1] for hit in hits], cosines)
        == pytest.approx(result.recall.share, abs=0.02)
    )
    assert result.shortlist < len(corpus_vectors) / 20


def test_recall_counts_ties_and_only_sampled_queries(spark):
    schema = "question int, similarity double"
    exact_hits = make_df(spark, schema, [(0, 0.9), (0, 0.8), (None, 0.5), (None, 0.5)])
    hits = make_df(
        spark, schema, [(0, 0.8), (0, 0.7), (None, 0.5), (None, 0.4999999), (2, 0.0)]
    )
    assert measure_recall(
        hits, exact_hits, ["question"], population=2
    ) == RecallEstimate(0.75, 0.75, 2)
    assert measure_recall(
        hits, exact_hits, ["question"], population=4
    ).floor == pytest.approx(0.75 - 3 * 0.125)


def test_finds_cross_group_duplicates_despite_many_same_group_duplicates(spark):
    rows = [("a" if row < 50 else "b", row, [1.0, 0.0]) for row in range(60)] + [
        ("c", 60, [0.0, 1.0])
    ]
    queries = make_df(spark, "book string, page int, embedding array<float>", rows)
    corpus = queries.toDF("other", "row", "embedding")
    hits = approximate_nearest_neighbors(
        queries, corpus, 3, 2, apart=ExclusionKeys("book", "other"), cell_rows=55
    ).hits
    expected = [("a", "b", 1.0, 150), ("b", "a", 1.0, 30)]
    assert (
        collect_sorted(
            hits.filter("book != 'c'").groupBy("book", "other", "similarity").count()
        )
        == expected
    )


def test_ticket_page_retrieval_reaches_90_percent_recall(spark, any_data, tmp_path):
    pages = embed_pages(any_data)
    requests = {
        text: hash_embedding(text)
        for (text,) in collect_sorted(
            read_input(spark, any_data, "support_tickets"), "request"
        )
    }
    requests = {text: vector for text, vector in requests.items() if vector is not None}

    hits = collect_sorted(
        books.ticket_page_retrieval_approx(spark, any_data, str(tmp_path))
    )
    assert [hit[:2] for hit in hits] == [
        (request, rank) for request in sorted(requests) for rank in (1, 2, 3)
    ]
    assert len({(request, path, page) for request, _, path, page, _ in hits}) == len(
        hits
    )
    assert [hit[-1] for hit in hits] == pytest.approx(
        [requests[r] @ pages[path, page] for r, _, path, page, _ in hits]
    )
    cosines = np.array(list(requests.values())) @ np.array(list(pages.values())).T
    assert sum(hit[-1] for hit in hits) > 0.95 * np.sort(cosines)[:, -3:].sum()
    report = Table(spark, f"{tmp_path}/request_page_recall").read().first()
    assert (
        0.9
        <= compute_recall([hit[-1] for hit in hits], cosines)
        == pytest.approx(report.recall, abs=0.02)
    )


def test_pages_link_to_nearest_neighbors_in_other_books(spark, any_data, tmp_path):
    pages = embed_pages(any_data)
    links = collect_sorted(books.related_book_pages(spark, any_data, str(tmp_path)))
    assert [link[:3] for link in links] == [
        (*page, rank) for page in pages for rank in (1, 2, 3)
    ]
    assert len({link[:2] + link[3:5] for link in links if link[0] != link[3]}) == len(
        links
    )
    assert [link[-1] for link in links] == pytest.approx(
        [pages[link[:2]] @ pages[link[3:5]] for link in links]
    )

    matrix = np.array(list(pages.values()))
    paths = np.array([path for path, _ in pages])
    recall = compute_recall(
        [link[-1] for link in links],
        np.where(paths[:, None] == paths, -1, matrix @ matrix.T),
    )
    assert (
        0.9
        <= recall
        == pytest.approx(
            Table(spark, f"{tmp_path}/related_page_recall").read().first()[0], abs=0.02
        )
    )
    assert collect_sorted(Table(spark, f"{tmp_path}/related_pages").read()) == links


def test_link_count_is_capped_by_page_count_of_other_books(spark, tmp_path):
    files = {
        "books/long.txt": "\f".join(f"page w{i}" for i in range(200)),
        "books/short.txt": "one\f?\ftwo",
    }
    links = books.related_book_pages(
        spark, write_inputs(tmp_path, stage_files=stage(files))
    )
    assert collect_sorted(links.groupBy("doc_path").count()) == [
        ("books/long.txt", 200 * 2),
        ("books/short.txt", 2 * 3),
    ]


def test_rag_with_approximate_search_recovers_most_exact_sources(
    spark, small_data, tmp_path
):
    exact_df, approx_df = (
        books.rag_book_answer(spark, small_data, str(tmp_path), min_recall=min_recall)
        for min_recall in (None, 0.9)
    )
    pairs = zip(
        collect_sorted(exact_df, "question_id", "sources"),
        collect_sorted(approx_df, "question_id", "sources"),
        strict=True,
    )
    assert (
        np.mean(
            [
                page in actual.split(";")
                for (_, expected), (_, actual) in pairs
                for page in expected.split(";")
            ]
        )
        >= 0.9
    )
