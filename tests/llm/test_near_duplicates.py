"""Test similarity sketches against their definition and near-duplicate groups against all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyword.llm import steps
from tallyword.llm.arrays import mix_hash
from tallyword.llm.jobs import near_duplicates
from tallyword.llm.near_duplicates import near_duplicate_groups
from tallyword.llm.shingles import ShingleSets
from tests.helpers import assert_matches_statement
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    corpus,
    make_edge_case_corpus,
    generate_text,
)


def extract_shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_deduplicate(rows, threshold_percent=80):
    shingle_sets = [(row[0], extract_shingles(row[1])) for row in rows]
    components = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if (
            None not in (left_id, right_id)
            and left
            and 100 * len(left & right) >= threshold_percent * len(left | right)
        ):
            merged = components[left_id], components[right_id]
            components = {
                doc_id: min(merged) if component in merged else component
                for doc_id, component in components.items()
            }
    return to_multiset(
        [
            (doc_id, len(shingles), components[doc_id], components[doc_id] == doc_id)
            for doc_id, shingles in shingle_sets
        ]
    )


def make_numbered_words(start, end):
    return " ".join(f"w{number}" for number in range(start, end))


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_early_stopping_does_not_change_sketches():
    shingle_sets = ShingleSets(
        pa.array(["one", make_numbered_words(0, 9), make_numbered_words(0, 300)]), 5
    )
    n_bins = 24
    for row, sketch in enumerate(shingle_sets.sketches(n_bins).tolist()):
        expected = [2**64] * n_bins
        for round_index in range(2 * n_bins):
            for hash_value in mix_hash(
                shingle_sets.hashes[
                    shingle_sets.offsets[row] : shingle_sets.offsets[row + 1]
                ]
                ^ mix_hash(np.array([round_index]))
            ).tolist():
                bin_index = (
                    (hash_value % 2**32) * n_bins >> 32
                    if round_index < n_bins
                    else round_index - n_bins
                )
                expected[bin_index] = min(
                    expected[bin_index], round_index << 58 | hash_value >> 6
                )
        assert sketch == expected


@pytest.mark.parametrize("size", [8, 80, 2000])
def test_bin_agreement_estimates_jaccard_similarity(size):
    starts = [10_000 * pair + shift for pair in range(100) for shift in (0, size // 4)]
    sketches = ShingleSets(
        pa.array([make_numbered_words(start, start + size + 4) for start in starts]), 5
    ).sketches(192)
    agreement = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.6, abs=0.015)
    assert agreement.std() < 1.25 * (0.6 * 0.4 / 192) ** 0.5


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    at_threshold = [make_numbered_words(0, 104), make_numbered_words(0, 89)]
    below_threshold = [make_numbered_words(500, 604), make_numbered_words(500, 588)]
    chain = [
        make_numbered_words(1000 + 8 * step, 1104 + 8 * step) for step in (2, 0, 3, 1)
    ]
    texts = [*at_threshold, *below_threshold, *chain, "A b", "a\tB", "a b c", "É", "é"]
    groups_df = near_duplicate_groups(corpus(spark, texts), threshold=0.85)
    components = [row.component_id for row in groups_df.orderBy("doc_id").collect()]
    assert components == [0, 0, 2, 3, 4, 4, 4, 4, 8, 8, 10, 11, 12]


@pytest.mark.parametrize(
    "percent, block_bytes", [(85, 2 << 20), (85, 12_000), (80, 12_000)]
)
def test_tiling_large_groups_preserves_components(spark, percent, block_bytes):
    rng = random.Random(0)
    original = generate_text("original", 150)
    footer = generate_text("footer", 90)
    texts = [apply_random_edits(original, rng.randint(0, 4), rng) for _ in range(150)]
    texts += [f"{generate_text(i % 50, 20)} {footer} {i}" for i in range(60)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    groups_df = near_duplicate_groups(
        corpus(spark, rows), percent / 100, block_bytes=block_bytes
    )
    assert to_multiset(groups_df) == brute_force_deduplicate(rows, percent)


def test_templated_pages_just_below_threshold_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    def count_shuffled_rows(n_pages):
        row_counts = []
        template = make_numbered_words(0, 100)
        rows = [
            (page, f"{template} {make_numbered_words(1_000 * page, 1_000 * page + 14)}")
            for page in range(1, n_pages)
        ]
        rows += [
            (n_pages, f"{template} {make_numbered_words(-11, 0)}"),
            (n_pages + 1, f"{rows[7][1]} and more"),
        ]

        def map_groups_spy(tiles_df, *args):
            row_counts.append(tiles_df.count())
            return steps.map_groups(tiles_df, *args)

        monkeypatch.setattr("tallyword.llm.near_duplicates.map_groups", map_groups_spy)
        assert to_multiset(
            near_duplicate_groups(corpus(spark, rows), block_bytes=10_000)
        ) == brute_force_deduplicate(rows)
        return sum(row_counts)

    assert count_shuffled_rows(400) < 5 * count_shuffled_rows(100)


def test_few_outliers_are_compared_to_large_group_without_prefix_filtering(
    spark, monkeypatch
):
    monkeypatch.delattr("tallyword.llm.near_duplicates._Verifier._prefix_entries")
    duplicates = [
        f"{make_numbered_words(0, 104)} {make_numbered_words(1_000 * i, 1_000 * i + 5)}"
        for i in range(1, 201)
    ]
    # Each outlier matches exactly one of the near duplicates, which is usually in a different block.
    outliers = [
        f"{duplicates[i]} {make_numbered_words(-100 * i, 25 - 100 * i)}"
        for i in range(10, 200, 20)
    ]
    rows = list(
        enumerate(
            [
                *duplicates,
                *outliers,
                f"{make_numbered_words(0, 104)} {make_numbered_words(500, 524)}",
            ]
        )
    )
    expected = brute_force_deduplicate(rows)
    assert {component for _, _, component, _ in expected} == {0, len(rows) - 1}
    assert (
        to_multiset(near_duplicate_groups(corpus(spark, rows), block_bytes=10_000))
        == expected
    )


def test_handles_edge_cases_and_empty_input(spark):
    assert to_multiset(
        near_duplicate_groups(make_edge_case_corpus(spark))
    ) == brute_force_deduplicate(EDGE_CASE_ROWS)
    assert near_duplicate_groups(corpus(spark, [])).isEmpty()


def test_near_duplicate_groups_match_reference_sql(spark, any_data):
    assert_matches_statement(
        near_duplicates(spark, any_data), "near_duplicates", any_data
    )
