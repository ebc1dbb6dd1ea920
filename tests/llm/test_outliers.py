"""Test robust outlier detection against a NumPy reference implementation. Anomalous texts are synthetic test data."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tallyword.llm.jobs import read_quality_labels, statistical_outliers
from tallyword.llm.quality_rules import reject_outliers
from tallyword.llm.robust_covariance import RobustCovariance, chi_squared_quantile
from tallyword.sources.inputs import read_input
from tests.helpers import assert_matches_statement, make_df, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    corpus,
    make_edge_case_corpus,
    generate_text,
)
from tests.llm.test_quality import statistics_of

# For seven dimensions: two chi-squared quantiles, and the consistency factors that correct
# the underestimated covariance of the central 75% and 97.5% of a sample.
USUAL = 16.0128
CUTOFF = 29.8775
RAW_FACTOR = 1.3250
FINAL_FACTOR = 1.0446


def reference_mcd(points, ridge):
    """Return the reweighted minimum covariance determinant (MCD) centre and covariance.

    Search all subsets for small inputs; otherwise apply concentration steps (C-steps) to random subsets.
    """

    def compute_moments(subset, factor=RAW_FACTOR):
        return subset.mean(axis=0), factor * np.cov(subset.T, bias=True) + ridge

    def compute_squared_distances(subset):
        centre, covariance = compute_moments(subset)
        return np.einsum(
            "ij,jk,ik->i", points - centre, np.linalg.inv(covariance), points - centre
        )

    support_size = math.ceil(0.75 * len(points))
    rng = np.random.default_rng(1)
    subsets = (
        [np.array(subset) for subset in combinations(points, support_size)]
        if len(points) <= 12
        else []
    )
    for _ in range(0 if subsets else 30):
        subsets.append(rng.choice(points, 8))
        for _ in range(15):
            subsets[-1] = points[
                np.argsort(compute_squared_distances(subsets[-1]))[:support_size]
            ]
    best_subset = min(
        subsets, key=lambda subset: np.linalg.slogdet(compute_moments(subset)[1])[1]
    )
    return compute_moments(
        points[compute_squared_distances(best_subset) <= USUAL], FINAL_FACTOR
    )


def reference_distances(documents):
    """Return robust Mahalanobis distances, keyed by doc_id, for documents that pass the fixed quality rules."""
    counts = np.array([statistics_of(row[1] or "") for row in documents])
    valid_mask = (counts[:, 0] >= 50) & (2 * counts[:, -1] <= counts[:, 0])
    words, chars, symbols, capitals, _, _, lines, repeated_lines, short, distinct, _ = (
        counts[valid_mask].T
    )
    sqrt_ratios = np.sqrt([symbols / chars, capitals / chars, repeated_lines / lines])
    points = np.column_stack(
        [
            np.log1p(words),
            np.log1p(chars / words),
            short / words,
            distinct / words,
            *sqrt_ratios,
        ]
    )
    ridge = np.diag(
        np.maximum(
            1e-6, 0.1 * points.var(axis=0) / (points != 0).mean(axis=0).clip(min=1e-9)
        )
    )

    valid_rows = [row for row, is_valid in zip(documents, valid_mask) if is_valid]
    estimates = {}
    distances = {}
    for row, point in zip(valid_rows, points):
        for depth in range(3):
            group_key = row[2 : 2 + depth]
            group_points = points[
                [other[2 : 2 + depth] == group_key for other in valid_rows]
            ]
            if group_key not in estimates:
                estimates[group_key] = reference_mcd(group_points, ridge)
            if not depth:
                centre, covariance = estimates[group_key]
            weight = len(group_points) / (len(group_points) + 100)
            shift = estimates[group_key][0] - centre
            covariance = weight * estimates[group_key][1] + (1 - weight) * (
                covariance + weight * np.outer(shift, shift)
            )
            centre = centre + weight * shift
        distances[row[0]] = math.sqrt(
            (point - centre) @ np.linalg.solve(covariance, point - centre)
        )
    return distances


def test_chi_squared_quantiles_match_tabulated_values():
    assert chi_squared_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_squared_quantile(0.975, 7) == pytest.approx(16.013, abs=1e-3)


@pytest.mark.parametrize("seed", range(5))
def test_search_finds_minimum_covariance_determinant_subset(seed):
    points = (
        np.random.default_rng(seed).normal(size=(12, 2))
        + 6 * (np.arange(12) < 2)[:, None]
    )
    best_subset = min(
        map(np.array, combinations(points, 9)),
        key=lambda subset: np.linalg.det(np.cov(subset.T)),
    )
    assert np.allclose(
        RobustCovariance((1e-6, 1e-6)).search(points).centre, best_subset.mean(axis=0)
    )


def test_blockwise_fit_recovers_covariance_despite_outlier_cluster(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.9], [0.9, 1.0]])
    points = np.vstack(
        [
            rng.multivariate_normal([5, -5], covariance, 4000),
            rng.normal([7, -7], 0.2, (800, 2)),
        ]
    )
    rows = [(1, salt, point) for salt, point in enumerate(points.tolist())] + [
        (2, 0, [0.0, 0.0])
    ]
    estimator = RobustCovariance((1e-3, 1e-3), block_rows=500)
    estimate, singleton_estimate = sorted(
        estimator.fit(
            make_df(spark, "group long, salt long, point array<double>", rows)
        ).collect()
    )
    whitening = np.reshape(estimate.whitening, (2, 2))
    assert np.allclose(
        estimate.centre, [5, -5], atol=0.08
    ) and singleton_estimate.centre == [0, 0]
    assert np.allclose(np.linalg.inv(whitening.T @ whitening), covariance, atol=0.12)


def test_distances_and_kept_flags_match_numpy_reference(spark, tiny_data):
    expected = reference_distances(
        collect_sorted(read_input(spark, tiny_data, "documents"))
    )
    scored_rows = (
        statistical_outliers(spark, tiny_data).filter("NOT base_failed").collect()
    )
    assert {row.doc_id: row.kept for row in scored_rows} == {
        doc_id: distance**2 <= CUTOFF for doc_id, distance in expected.items()
    }
    # Spark weights the outermost distance bin of a group's support fractionally, while NumPy selects whole rows.
    assert {row.doc_id: row.distance for row in scored_rows} == pytest.approx(
        expected, rel=0.05, abs=0.1
    )


def test_outlier_distance_depends_on_source_and_source_size(spark):
    source_sizes = [1, 15, 49, 51, 100]
    rows = [
        (doc_id, generate_text(doc_id, 70 + doc_id % 60), "en", "books")
        for doc_id in range(900)
    ]
    rows += [
        (-1, generate_text(-i, 70 + i % 60).upper(), "en", str(size))
        for size in source_sizes
        for i in range(size)
    ]
    probes = [
        (1_000 + i, generate_text("probe").upper(), "en", str(source))
        for i, source in enumerate(["books", *source_sizes])
    ]
    scored_rows = (
        reject_outliers(corpus(spark, rows + probes))
        .filter("doc_id >= 1000")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in scored_rows] == [False, True, True, True, True, True]
    distances = [row.distance for row in scored_rows]
    assert (
        distances[0]
        > distances[1]
        > distances[2]
        > distances[3]
        == pytest.approx(distances[4], rel=0.02)
    )


def test_detects_multivariate_outlier_with_typical_marginals(spark):
    """Longer texts have a lower distinct-word ratio. The probe's length and ratio are unusual only in combination."""
    texts = [generate_text(i, round(60 * 1.035**i)) for i in range(150)]
    words = (generate_text("probe", 56).split() * 2)[:90]
    probe = " ".join(np.random.default_rng(0).permutation(words))
    scored_rows = (
        reject_outliers(corpus(spark, [probe, *texts])).orderBy("doc_id").collect()
    )
    for get_feature in (
        lambda row: row.n_words,
        lambda row: row.n_distinct_words / row.n_words,
    ):
        assert (
            0.03
            < np.mean(
                [
                    get_feature(row) < get_feature(scored_rows[0])
                    for row in scored_rows
                    if row.kept
                ]
            )
            < 0.97
        )
    assert (
        not scored_rows[0].base_failed
        and not scored_rows[0].kept
        and sum(row.kept for row in scored_rows) > 140
    )


def test_handles_edge_cases_and_all_duplicate_all_short_or_empty_input(spark):
    scored_df = reject_outliers(make_edge_case_corpus(spark)).filter(
        "distance IS NOT NULL"
    )
    meets_min_length = [
        (row[0], statistics_of(row[1] or "")[0] >= 50) for row in EDGE_CASE_ROWS
    ]
    assert to_multiset(scored_df, "doc_id", ~col("base_failed")) == to_multiset(
        meets_min_length
    )
    assert {(5, True), (8, False), (1, False)} <= set(
        to_multiset(scored_df, "doc_id", "kept")
    )
    duplicate_rows = reject_outliers(
        corpus(spark, [(None, generate_text(0), None, None)] * 60)
    ).collect()
    assert all(row.kept and row.distance < 1e-3 for row in duplicate_rows)
    assert to_multiset(
        reject_outliers(corpus(spark, [None, "short"])), "kept", "distance"
    ) == to_multiset([(False, None)] * 2)
    assert reject_outliers(corpus(spark, [])).isEmpty()


def test_keeps_high_quality_and_rejects_low_quality_documents(spark, any_data):
    scored_df = statistical_outliers(spark, any_data)
    assert_matches_statement(scored_df, "fixed_quality_rules", any_data)
    labelled_df = scored_df.filter("NOT base_failed").join(
        read_quality_labels(spark, any_data), "doc_id"
    )
    retention_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.15
