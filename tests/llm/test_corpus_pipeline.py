"""Tests for the corpus pipeline: per stage on synthetic cases, and end to end on the documents table."""

import pytest

import corpus_pipeline
from corpus_pipeline import COLUMNS, PIPELINE_STAGES
from tallyword.llm.jobs import read_quality_labels
from tallyword.llm.steps import stored
from tallyword.llm.vocabularies import BYTE_TOKENIZER, read_vocabulary
from tallyword.sources import storage
from tallyword.sources.inputs import read_input
from tallyword.sources.workspace import shared_root
from tests.helpers import get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    corpus,
    make_edge_case_corpus,
    generate_text,
)
from tests.llm.test_packing import make_reference_encoder


def test_each_stage_removes_only_targeted_content(spark, tiny_data):
    original = generate_text("original", 400)
    passage = generate_text("passage", 60)
    injected = {
        1000: original,
        1001: "1234 5678 ?!",
        1002: "$$$ ".join(generate_text("junk", 200).split()),
        1003: original + " Nearly.",
        1004: f"{generate_text('first', 200)} {passage}",
        1005: f"{generate_text('second', 200)}:{passage}",
    }
    docs_df = read_input(spark, tiny_data, "documents").union(
        corpus(spark, list(injected.items()))
    )
    dropped_ids = []
    for name, stage in PIPELINE_STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, tiny_data), name)
        assert tuple(docs_df.columns) == COLUMNS
        remaining = {
            row.doc_id: row for row in docs_df.filter("doc_id >= 1000").collect()
        }
        dropped_ids.append(sorted(injected.keys() - remaining.keys()))
    assert dropped_ids == [[1001], [1001, 1002], [1001, 1002, 1003], [1001, 1002, 1003]]
    assert [remaining[doc_id].text for doc_id in (1000, 1004, 1005)] == [
        original,
        injected[1004],
        f"{generate_text('second', 200)}:",
    ]
    assert all(row.n_chars == len(row.text) for row in remaining.values())


@pytest.mark.parametrize("name, stage", PIPELINE_STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, tiny_data, name, stage):
    input_rows = [row[:2] for row in EDGE_CASE_ROWS]
    result_df = stage(spark, make_edge_case_corpus(spark), tiny_data)
    blank_rows = [row for row in input_rows if not (row[1] or "").split()]
    duplicate_row = (2**63 - 1, generate_text("twice"))
    dropped = {
        "language_id": [*blank_rows, (4, "12 345 !?")],
        "quality_classifier": blank_rows,
        "near_duplicates": [
            duplicate_row,
            input_rows[4],
            max(input_rows[6:8]),
            *(row for row in input_rows if row[0] is None),
        ],
        "repeated_passages": [duplicate_row, (9, "x" * 5_000)],
    }
    if name == "packing":
        encode = make_reference_encoder(read_vocabulary(None, BYTE_TOKENIZER))
        token_counts = [(doc_id, len(encode(text)) + 1) for doc_id, text in input_rows]
        assert to_multiset(
            result_df.filter("start = 0"), "doc_id", "doc_tokens"
        ) == to_multiset(token_counts)
    else:
        truncated = [(9, "x")] if name == "repeated_passages" else []
        assert to_multiset(result_df, "doc_id", "text") == to_multiset(
            input_rows
        ) - to_multiset(dropped[name]) + to_multiset(truncated)
    assert stage(spark, corpus(spark, []), tiny_data).isEmpty()


def test_duplicate_id_keeps_first_text_in_sort_order(spark, tiny_data):
    rows = [
        *[(1, "b")] * 500,
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (3, None),
        (3, None),
        (None, "c"),
    ]
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, corpus(spark, rows), tiny_data
    )
    assert to_multiset(deduplicated_df, "doc_id", "text") == to_multiset(
        [(1, "a"), (3, None)]
    )


def test_dropping_few_duplicates_does_not_shuffle_text(spark, tiny_data):
    docs_df = stored(
        corpus(
            spark,
            [generate_text("same"), generate_text("same"), generate_text("other")],
        ),
        "documents",
    )
    deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, docs_df, tiny_data)
    assert "hashpartitioning" not in get_executed_plan(deduplicated_df)
    assert to_multiset(deduplicated_df, "doc_id") == to_multiset([(0,), (2,)])


def test_pipeline_packs_documents_and_excludes_low_quality(spark, tiny_data, tmp_path):
    def list_intermediate_tables():
        return storage.matches(spark, f"{shared_root(spark)}/tallyword/*/_SUCCESS")

    tables_before = list_intermediate_tables()
    corpus_pipeline.main([tiny_data, f"{tmp_path}/pieces"])
    assert list_intermediate_tables() == tables_before
    packed_ids = {
        row.doc_id
        for row in spark.read.parquet(f"{tmp_path}/pieces").select("doc_id").collect()
    }
    quality_labels = dict(read_quality_labels(spark, tiny_data).collect())
    assert all(quality_labels.get(doc_id, 1) for doc_id in packed_ids)
    assert len(packed_ids) > 130
