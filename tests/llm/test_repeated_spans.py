"""Tests for suffix sorting and repeated span removal against brute-force references."""

import random
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyword.llm.anchors import compute_anchor_segments
from tallyword.llm.jobs import repeated_passages
from tallyword.llm.repeated_spans import remove_repeated_spans
from tallyword.llm.suffix_sorting import sort_suffixes
from tallyword.sources.inputs import read_input
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    corpus,
    make_edge_case_corpus,
    generate_text,
)


def brute_force_remove_spans(rows, length=100):
    """Remove repeated spans by brute force. Return (doc_id, n_bytes, n_removed, span count, kept bytes) per row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        {(row[0], (row[1] or "").encode()) for row in rows}, key=lambda row: row[0] or 0
    ):
        removed = bytearray(len(text))
        for start in range(0 if doc_id is None else len(text) - length + 1):
            if text[start : start + length] in seen:
                removed[start : start + length] = b"\1" * length
            seen.add(text[start : start + length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(text),
            sum(removed),
            sum(is_removed for is_removed, _ in groupby(removed)),
            kept_bytes,
        )
    return [results[row[0], (row[1] or "").encode()] for row in rows]


def collect_span_removal_results(documents, **options):
    result_df = remove_repeated_spans(documents, **options)
    return to_multiset(
        result_df.selectExpr("doc_id", "n_bytes", "n_removed", "size(spans)", "kept")
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"a" * 19, b"ab" * 11]),
        max_size=40,
    ),
    st.integers(1, 45),
)
def test_suffix_sort_is_stable_within_buckets(parts, length):
    text = b"".join(parts)
    starts = np.arange(max(0, len(text) - length + 1))
    keys = [(start // 150, text[start : start + length]) for start in starts]
    order, is_new_key = sort_suffixes(
        np.frombuffer(text, np.uint8), starts, starts // 150, length
    )
    assert order.tolist() == sorted(starts, key=keys.__getitem__)
    assert is_new_key.tolist() == [
        i == 0 or keys[order[i]] != keys[order[i - 1]] for i in starts
    ]


def test_equal_windows_have_equal_anchors_regardless_of_position():
    texts = [
        generate_text(0, 7000),
        "",
        "shifted " + generate_text(0, 7000),
        "ab" * 5000,
        "short",
    ]
    segments = compute_anchor_segments(pa.array(texts), 100)
    anchors = {}
    covered = []
    for row, start, n_windows, anchor in zip(
        *(segments[name] for name in ("row", "start", "windows", "anchor"))
    ):
        for offset in range(start, start + n_windows):
            covered.append((row, offset))
            assert (
                anchors.setdefault(texts[row][offset : offset + 100], anchor) == anchor
            )
    assert covered == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - 99)
    ]


def test_removes_expected_spans_from_small_example(spark):
    result_df = remove_repeated_spans(
        corpus(spark, ["abcdef", "xabcdxbcdefy", "aaaaaa", "abc"]), length=4
    )
    assert [
        (row.kept, [tuple(span) for span in row.spans])
        for row in result_df.orderBy("doc_id").collect()
    ] == [
        (b"abcdef", []),
        (b"xxy", [(1, 5), (6, 11)]),
        (b"a", [(1, 6)]),
        (b"abc", []),
    ]


@pytest.mark.parametrize("options", [{}, {"crowded_segments": 2, "bucket_bytes": 5000}])
def test_duplicates_overlaps_and_shared_lines_match_brute_force(spark, options):
    rng = random.Random(1)
    passage = generate_text("passage", 90, "de")
    line = generate_text("line", 11)
    texts = [passage[:99] + "#", "De " * 3000, "De " * 40, passage + passage]
    for seed in range(80):
        start = rng.randrange(300)
        excerpt = passage[start : start + rng.randrange(60, 300)]
        texts.append(
            rng.choice(
                [
                    f"{generate_text(seed, 20)} {excerpt} {line} {generate_text(-seed, 9)}",
                    rng.choice(texts),
                ]
            )
        )
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    assert collect_span_removal_results(
        corpus(spark, rows).repartition(5), **options
    ) == to_multiset(brute_force_remove_spans(rows))


def test_handles_edge_case_rows_and_empty_input(spark):
    assert collect_span_removal_results(make_edge_case_corpus(spark)) == to_multiset(
        brute_force_remove_spans(EDGE_CASE_ROWS)
    )
    assert not collect_span_removal_results(corpus(spark, []))


def test_as_text_drops_partial_utf8_characters(spark):
    result_df = remove_repeated_spans(
        corpus(spark, ["abcä", "xabcöy", None]), length=4, as_text=True
    )
    assert [row.kept for row in result_df.orderBy("doc_id").collect()] == [
        "abcä",
        "xy",
        None,
    ]


def test_repeated_passages_report_matches_brute_force(spark, tiny_data):
    expected = brute_force_remove_spans(
        read_input(spark, tiny_data, "documents").collect()
    )
    digests = [(*row[:-1], sha256(row[-1]).hexdigest()) for row in expected]
    assert to_multiset(
        repeated_passages(spark, tiny_data).drop("spans")
    ) == to_multiset(digests)
