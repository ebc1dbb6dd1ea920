"""Test embeddings, nearest-neighbour search, the IVF index and RAG answers against brute-force results."""

from dataclasses import replace

import numpy as np
import pytest

from tallyword.models.embedding import HashingEmbedder
from tallyword.operators.cells import seed_centres, refine_cells
from tallyword.operators.nearest import nearest
from tallyword.plans.corpus import books, texts
from tallyword.plans.statements import load_statement
from tallyword.sources.inputs import read_input, read_lookup
from tallyword.sources.table import Table
from tests.helpers import (
    brute_force_top_k,
    make_df,
    hash_embedding,
    get_executed_plan,
    collect_sorted,
    run_sql,
    stage,
    write_inputs,
)

INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [0.0] * 4,
    [1.0, None, 0.0, 0.0],
    [1.0, float("nan"), 0.0, 0.0],
    [float("inf"), 0, 0, 0],
]


def make_vector_df(spark, id_col, vectors):
    return make_df(
        spark, f"{id_col} int, embedding array<float>", list(enumerate(vectors))
    ).repartition(3)


def book_pages(data_dir):
    pages = run_sql(load_statement("page_chunks"), data_dir).to_pylist()
    return {(page["doc_path"], page["page_num"]): page["chunk_text"] for page in pages}


@pytest.mark.parametrize("block_values", [1 << 20, 4 * 7], ids=["broadcast", "stored"])
def test_nearest_matches_brute_force_and_breaks_ties_by_lowest_id(spark, block_values):
    rng = np.random.default_rng(4)
    corpus_vectors, query_vectors = (
        rng.choice([-1.0, 1.0, 2.0], (num_rows, 4)) for num_rows in (60, 20)
    )
    questions_df = make_vector_df(
        spark, "question", query_vectors.tolist() + INVALID_VECTORS
    )
    hits_df = nearest(
        questions_df,
        make_vector_df(spark, "row", corpus_vectors.tolist() + INVALID_VECTORS),
        5,
        4,
        block_values,
    )
    corpus = {
        row_id: vector / np.linalg.norm(vector)
        for row_id, vector in enumerate(corpus_vectors)
    }
    expected = [
        (
            question_id,
            rank,
            row_id,
            pytest.approx(corpus[row_id] @ vector / np.linalg.norm(vector)),
        )
        for question_id, vector in enumerate(query_vectors)
        for rank, row_id in enumerate(
            brute_force_top_k(vector / np.linalg.norm(vector), corpus, 5), start=1
        )
    ]
    assert collect_sorted(hits_df) == expected


def test_multiple_query_blocks_do_not_shuffle_corpus(spark, tiny_data):
    questions_df = make_vector_df(
        spark, "question", np.random.default_rng(3).normal(size=(9, 64)).tolist()
    )
    plan = get_executed_plan(
        nearest(
            questions_df,
            read_input(spark, tiny_data, "embeddings"),
            2,
            64,
            block_values=128,
        )
    )
    assert "Exchange" not in plan[plan.index("MapInArrow") :] and "Join" not in plan


@pytest.mark.parametrize("usable", [0, 2])
def test_nearest_returns_all_valid_vectors_when_fewer_than_k(spark, usable):
    corpus_df = make_vector_df(
        spark, "row", np.eye(4)[:usable].tolist() + INVALID_VECTORS
    )
    hits_df = nearest(
        make_vector_df(spark, "question", [[1.0, 2.0, 0.0, 0.0]]), corpus_df, 3, 4
    )
    assert collect_sorted(hits_df, "hit_rank", "row") == [(1, 1), (2, 0)][:usable]


def test_vector_index_cells_converge(spark, any_data, tmp_path):
    assignments = collect_sorted(
        texts.vector_index_cells(spark, any_data, str(tmp_path))
    )
    embeddings = {
        vec_id: vector
        for vec_id, vector in read_input(spark, any_data, "embeddings").collect()
        if vector
    }
    vec_ids, cells, similarities = map(np.array, zip(*assignments))
    vectors = np.array(
        [embeddings[vec_id] / np.linalg.norm(embeddings[vec_id]) for vec_id in vec_ids]
    )
    centroids = np.array([vectors[cells == cell].mean(axis=0) for cell in range(16)])
    cosines = vectors @ centroids.T / np.linalg.norm(centroids, axis=1)

    assert (
        list(vec_ids) == sorted(embeddings)
        and np.bincount(cells).max() <= len(vec_ids) / 4
    )
    assert similarities == pytest.approx(
        cosines[np.arange(len(vec_ids)), cells], abs=1e-7
    )
    assert np.mean(cosines.max(axis=1) - similarities <= 0.001) >= 0.99
    stored_centroids = [
        centroid
        for _, centroid in collect_sorted(Table(spark, f"{tmp_path}/centres").read())
    ]
    assert np.allclose(stored_centroids, centroids, atol=1e-7)


def test_vector_index_search_is_exact_when_all_cells_are_probed(
    spark, tiny_data, tmp_path
):
    cell_by_vec_id = dict(
        collect_sorted(
            texts.vector_index_cells(spark, tiny_data, str(tmp_path)), "vec_id", "cell"
        )
    )
    questions_df = make_vector_df(
        spark, "question", np.random.default_rng(8).normal(size=(4, 64)).tolist()
    )
    exact_hits = collect_sorted(
        texts.nearest_embeddings(spark, tiny_data, questions_df, 64).drop("similarity")
    )
    assert (
        collect_sorted(
            texts.search_vector_index(
                spark, str(tmp_path), questions_df, 5, probes=16
            ).drop("similarity")
        )
        == exact_hits
    )
    hits = texts.search_vector_index(
        spark, str(tmp_path), questions_df, 5, probes=1
    ).collect()
    assert (
        len(hits) == 20
        and len({(hit.question, cell_by_vec_id[hit.vec_id]) for hit in hits}) == 4
    )


def test_clustering_from_poor_initial_centroids_is_independent_of_partitioning(spark):
    vectors = (
        np.random.default_rng(6).normal(size=(60, 4)) * 0.1
        + np.eye(4)[np.arange(60) % 2]
    )
    df = make_vector_df(spark, "row", vectors.tolist() + INVALID_VECTORS)
    assert np.array_equal(seed_centres(df, 4, 2), seed_centres(df.coalesce(1), 4, 2))
    poor_centroids = np.array([[0.9, 0, 0.44, 0], [0.9, 0, -0.44, 0]])
    assignments = collect_sorted(
        refine_cells(df, poor_centroids)[0], "row", "cell", "similarity"
    )
    assert assignments == collect_sorted(
        refine_cells(df.coalesce(1), poor_centroids)[0], "row", "cell", "similarity"
    )
    assert len(assignments) == 60


def test_embed_corpus_adds_unit_embeddings_and_preserves_columns(spark, tmp_path):
    documents = ["Tea, TEA and 2 cafés", "cafés 2\ttea_and tea", "?!", "", None]
    data_dir = write_inputs(
        tmp_path,
        documents=[(doc_id, text, "en") for doc_id, text in enumerate(documents)],
    )
    embedded = collect_sorted(
        texts.embed_corpus(spark, data_dir, str(tmp_path / "out"))
    )
    expected = pytest.approx(hash_embedding(documents[0]).tolist(), abs=1e-7)
    assert embedded == [
        (0, 5, expected),
        (1, 5, expected),
        (2, 0, None),
        (3, 0, None),
        (4, 0, None),
    ]
    table = Table(spark, f"{tmp_path}/out/documents")
    assert collect_sorted(table.read().drop("embedding")) == collect_sorted(
        table.read(version=1)
    )


def test_embedding_dimension_mismatch_fails_without_updating_table(
    spark, tiny_data, tmp_path
):
    class WrongDimensionEmbedder(HashingEmbedder):
        def __call__(self, batch):
            return np.ones((len(batch), 767))

    with pytest.raises(Exception, match="767"):
        texts.embed_corpus(spark, tiny_data, str(tmp_path), WrongDimensionEmbedder())
    assert "embedding" not in Table(spark, f"{tmp_path}/documents").read().columns


def test_rag_answers_use_nearest_documents(spark, any_data):
    documents = {
        row.doc_id: row for row in read_input(spark, any_data, "documents").collect()
    }
    vectors = {
        doc_id: hash_embedding(document.text) for doc_id, document in documents.items()
    }
    questions = dict(read_input(spark, any_data, "benchmark").collect())
    answers = texts.rag_text_answer(spark, any_data).collect()
    assert sorted(answer.item_id for answer in answers) == sorted(questions)
    for item_id, hit_ids, context, prompt, answer in answers:
        hits = [
            documents[doc_id]
            for doc_id in brute_force_top_k(
                hash_embedding(questions[item_id]), vectors, 3
            )
        ]
        assert hit_ids == ",".join(str(hit.doc_id) for hit in hits)
        assert context == "\n\n".join(
            f"Law {h.doc_id} - {h.source}: {h.text}"
            for h in hits
            if h.source is not None
        )
        assert 0 < prompt.index(questions[item_id]) < prompt.rindex(context) and answer


@pytest.mark.parametrize(
    "job, list_name, k",
    [(books.rag_book_answer, "question", 3), (books.rag_book_plan, "goal", 5)],
)
def test_rag_answers_use_nearest_pages(spark, any_data, job, list_name, k):
    pages = book_pages(any_data)
    vectors = {page_key: hash_embedding(text) for page_key, text in pages.items()}
    questions = dict(
        read_lookup(spark, any_data, list_name, key="code", text="name").collect()
    )
    answers = collect_sorted(job(spark, any_data))
    assert [answer[0] for answer in answers] == sorted(questions)
    for question_id, sources, context, prompt, answer in answers:
        hits = brute_force_top_k(hash_embedding(questions[question_id]), vectors, k)
        assert sources == ";".join(f"{path}#{page}" for path, page in hits)
        assert context == "\n\n".join(
            f"Page {page}: {pages[path, page]}" for path, page in hits
        )
        assert (
            0 < prompt.index(questions[question_id]) < prompt.rindex(context) and answer
        )


def test_new_questions_reuse_stored_pages_without_source_data(spark, tmp_path):
    book = "Owls hunt at night.\f\fBees make honey. They also sting."
    files = stage({"books/a.txt": book, "books/scan.tif": b"\xff"})
    data_dir = write_inputs(tmp_path, stage_files=files, lookups=[])
    out_dir = str(tmp_path / "out")
    assert books.rag_book_answer(spark, data_dir, out_dir).isEmpty()

    questions_df = make_df(
        spark,
        "question_id string, question string",
        [("1", "Who makes honey?"), ("2", None)],
    )
    answers_df = books.rag_book_answer(
        spark, "no inputs here", out_dir, questions_df, hits=1
    )
    assert collect_sorted(answers_df, "sources", "answer") == [
        ("", "The excerpts do not say."),
        ("books/a.txt#2", "Page 2: Bees make honey."),
    ]
    retriever = books.book_library(spark, data_dir, out_dir, HashingEmbedder())
    with pytest.raises(ValueError, match="embedded by"):
        replace(retriever, embedder=HashingEmbedder("another")).retrieve(
            questions_df, "question_id", 1
        )
