"""Tests that a row duplicated thousands of times yields a result per copy without causing task skew."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyword.llm import near_duplicates, packing, robust_covariance
from tallyword.llm.quality_rules import reject_outliers
from tallyword.llm.repeated_rows import deduplicate_rows, with_copy_numbers
from tallyword.llm.repeated_spans import remove_repeated_spans
from tallyword.llm.steps import map_groups, stored
from tests.llm.corpora import to_multiset, corpus, generate_text

TEXT = generate_text("repeated", 200)
COPIES = 3000


@pytest.fixture(scope="module")
def documents(spark):
    return stored(
        corpus(
            spark,
            [(1, TEXT)] * COPIES
            + [(2, f"{TEXT} Nearly."), (3, generate_text("other"))],
        ),
        "repeated",
    )


@pytest.fixture
def group_sizes(monkeypatch):
    """Record the row count of each group that an operator passes to `map_groups`."""
    sizes = []

    def spy_map_groups(df, keys, *args):
        sizes.extend(group["count"] for group in df.groupBy(*keys).count().collect())
        return map_groups(df, keys, *args)

    for module in (near_duplicates, packing, robust_covariance):
        monkeypatch.setattr(module, "map_groups", spy_map_groups)
    return sizes


@pytest.mark.parametrize("broadcast_bytes", [10 << 20, -1])
def test_duplicates_are_dropped_or_numbered(spark, settings, broadcast_bytes):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    counts = Counter(
        {
            (1, "a"): 11,
            (1, "b"): 1,
            (2, "a"): 1,
            (None, "a"): 2,
            (None, None): 4,
            (3, None): 1,
        }
    )
    df = corpus(spark, list(counts.elements())).select("doc_id", "text")
    assert to_multiset(deduplicate_rows(df)) == to_multiset(list(counts))
    assert to_multiset(with_copy_numbers(df)) == to_multiset(
        [(*row, copy or None) for row in counts for copy in range(counts[row])]
    )


def test_deduplication_is_noop_for_unique_ids(spark):
    df = corpus(spark, ["a", "a", "b"])
    assert deduplicate_rows(df) is df


def test_packing_distributes_duplicates_across_pools(documents, group_sizes):
    pieces = packing.pack_sequences(documents, pool_bytes=100 * len(TEXT))
    assert to_multiset(pieces.filter("start = 0"), "doc_id") == {
        (1,): COPIES,
        (2,): 1,
        (3,): 1,
    }
    assert max(group_sizes) < 150


def test_near_duplicate_detection_compares_only_one_copy(documents, group_sizes):
    groups = near_duplicates.near_duplicate_groups(documents)
    assert to_multiset(groups, "doc_id", "component_id") == {
        (1, 1): COPIES,
        (2, 1): 1,
        (3, 3): 1,
    }
    assert max(group_sizes) == 2


def test_outlier_rule_distributes_duplicates_across_blocks(documents, group_sizes):
    assert (
        to_multiset(reject_outliers(documents, block_rows=300), "doc_id", "kept")[
            1, True
        ]
        == COPIES
    )
    assert max(group_sizes) < 400


def test_span_removal_treats_duplicate_rows_as_one_document(documents):
    result_df = remove_repeated_spans(documents, as_text=True)
    assert to_multiset(result_df, "doc_id", "kept") == {
        (1, TEXT): COPIES,
        (2, " Nearly."): 1,
        (3, generate_text("other")): 1,
    }
