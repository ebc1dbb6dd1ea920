"""Tests for text statistics and the hierarchical quality classifier. Low-quality texts and URLs are synthetic."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, avg, col

from tallyword.llm.jobs import document_quality, read_quality_labels
from tallyword.llm.quality_classifier import classify_quality, parse_site
from tallyword.llm.text_statistics import text_statistics
from tallyword.sources.inputs import read_input
from tests.helpers import apply, make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    corpus,
    make_edge_case_corpus,
    generate_text,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def statistics_of(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return (
        len(words),
        sum(map(len, words)),
        *(
            len(re.findall(pattern, text))
            for pattern in ("[#*$%&|<>]", "[A-Z]", "[0-9]", "[.!?]")
        ),
        len(lines),
        len(lines) - len(set(lines)),
        sum(len(word.encode()) <= 3 for word in words),
        len(set(words)),
        len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
    )


def test_statistics_match_reference(spark):
    rng, parts = np.random.default_rng(0), [
        "a ",
        "a ",
        "B ",
        "\n",
        "\n",
        "\r",
        "é#",
        "😀.",
        "7",
    ]
    texts = ["".join(rng.choice(parts, rng.integers(30))) for _ in range(400)] + [
        row[1] for row in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, *statistics_of(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert to_multiset(text_statistics(corpus(spark, texts))) == to_multiset(expected)


def test_parse_site_extracts_host_and_section(spark):
    urls = [
        "https://Blog.Example.org/news/2020/a.html?x=1",
        "http://example.org/page",
        "not a url",
        None,
    ]
    sites = apply(spark, lambda url: array(*parse_site(url)), urls)
    assert sites == [
        ["blog.example.org", "news"],
        ["example.org", ""],
        [None, None],
        [None, None],
    ]


def reference_text_log_odds(texts, labels):
    (
        words,
        chars,
        *char_class_counts,
        lines,
        repeated_lines,
        short,
        distinct,
        repeated,
    ) = np.array(list(map(statistics_of, texts))).T
    ratios = [
        *(n / chars for n in char_class_counts),
        *(n / words for n in (short, distinct, repeated, lines)),
    ]
    ratios.append(repeated_lines / lines)
    features = np.column_stack(
        [np.log1p(words), np.log1p(chars / words), *ratios, *np.sqrt(ratios)]
    )
    train_ids = list(labels)
    targets = np.array(list(labels.values()))
    features = (features - features[train_ids].mean(axis=0)) / features[train_ids].std(
        axis=0
    ).clip(min=0.01)
    features = np.column_stack([np.ones(len(texts)), features])
    weights = np.zeros(21)
    for _ in range(20_000):
        errors = targets - 1 / (1 + np.exp(-features[train_ids] @ weights))
        weights += 0.002 * (features[train_ids].T @ errors - weights)
    return features @ weights


def reference_site_rates(sites, quality):
    """Return smoothed quality rates per document: over its host's other paths, and leave-one-out within its path."""

    def estimate_prior_strength(groups):
        overdispersion = sum(
            (quality[mask] - rate).sum() ** 2 / (rate * (1 - rate)) - mask.sum()
            for mask, rate in groups
        )
        return np.clip(
            sum(mask.sum() * (mask.sum() - 1) for mask, _ in groups)
            / max(overdispersion, 1e-9)
            - 1,
            2,
            1e6,
        )

    def smooth_rate(mask, prior, weight):
        return (quality[mask].sum() + weight * prior) / (mask.sum() + weight)

    global_rate = (quality.sum() + 1) / (len(quality) + 2)
    host_masks = {
        host: np.array([other[0] == host for other in sites]) for host, _ in sites
    }
    path_masks = {site: np.array([other == site for other in sites]) for site in sites}
    host_weight = estimate_prior_strength(
        [(mask, global_rate) for mask in host_masks.values()]
    )
    priors = {
        site: smooth_rate(host_masks[site[0]] & ~mask, global_rate, host_weight)
        for site, mask in path_masks.items()
    }
    path_weight = estimate_prior_strength(
        [(path_masks[site], priors[site]) for site in path_masks]
    )
    loo_masks = ~np.eye(len(quality), dtype=bool)
    rates = [
        (priors[site], smooth_rate(path_masks[site] & mask, priors[site], path_weight))
        for site, mask in zip(sites, loo_masks)
    ]
    return np.array(rates).T


def test_posteriors_match_reference_for_pages_with_urls(spark):
    rng = np.random.default_rng(0)
    sites = list(zip(rng.zipf(1.6, 300) % 9, rng.choice(["", "news", "shop"], 300)))
    is_good = [
        rng.random() < 0.15 + 0.5 * (host % 2) + 0.3 * (path == "news")
        for host, path in sites
    ]
    texts = [
        generate_text(i, 40 + i % 50) + " $" * rng.integers(4 if good else 7)
        for i, good in enumerate(is_good)
    ]
    urls = [
        f"https://Site{host}.example/{path}{'/' * bool(path)}page.html?from=/a/b/"
        for host, path in sites
    ]
    labels = {i: int(good) for i, good in enumerate(is_good) if i % 3}
    pages = make_df(
        spark,
        "doc_id bigint, text string, url string",
        list(zip(range(300), texts, urls)),
    )
    scored_df = classify_quality(
        pages, make_df(spark, LABEL_SCHEMA, list(labels.items())), *parse_site("url")
    ).orderBy("doc_id")

    odds = np.exp(reference_text_log_odds(texts, labels))
    quality = np.array(
        [labels.get(i, doc_odds / (1 + doc_odds)) for i, doc_odds in enumerate(odds)]
    )
    (host_rate, path_rate), positives = reference_site_rates(sites, quality), sum(
        labels.values()
    )
    posterior = (
        odds
        * (len(labels) - positives + 1)
        / (positives + 1)
        * path_rate
        / (1 - path_rate)
    )
    expected = np.column_stack(
        [
            odds / (1 + odds),
            host_rate,
            path_rate,
            posterior / (1 + posterior),
            posterior >= 1,
        ]
    )
    assert np.allclose(
        scored_df.drop("doc_id", "text_hash").collect(), expected, atol=1e-5
    )
    assert np.mean((posterior >= 1) != (odds >= 1)) > 0.05


def test_site_rates_separate_identical_texts_and_sparse_sites_shrink_to_prior(spark):
    # (host, path, document count, good document count)
    sites = [
        ("good", "a", 60, 58),
        ("good", "b", 60, 57),
        ("good", "spam", 60, 3),
        ("fine", "a", 90, 85),
    ]
    sites += [("bad", "a", 60, 2), ("bad", "b", 60, 4)]
    sites += [("bad", "new", 0, 0), ("good", "new", 0, 0), ("tiny", "a", 1, 0)]
    labelled = [
        (host, path, int(i < n_good))
        for host, path, n_docs, n_good in sites
        for i in range(n_docs)
    ]
    rows = [
        (doc_id, "The same text.", path, host)
        for doc_id, (host, path, *_) in enumerate([*sites, *labelled])
    ]
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        [(len(sites) + i, quality) for i, (*_, quality) in enumerate(labelled)],
    )
    scored_rows = (
        classify_quality(corpus(spark, rows), labels, "source", "lang")
        .orderBy("doc_id")
        .take(len(sites))
    )
    scores = {site[:2]: row.score for site, row in zip(sites, scored_rows)}

    assert len({round(row.text_score, 9) for row in scored_rows}) == 1
    assert (
        scores["good", "a"] > 0.85
        and scores["good", "spam"] < 0.2
        and scores["bad", "a"] < 0.1
    )
    assert scores["bad", "new"] < 0.15 < 0.6 < scores["good", "new"]
    assert scores["bad", "a"] + 0.2 < scores["tiny", "a"] < scored_rows[0].text_score


def test_classifier_is_accurate_on_holdout_labels(spark, small_data):
    documents = read_input(spark, small_data, "documents")
    labels = read_quality_labels(spark, small_data)
    scored_df = classify_quality(
        documents,
        labels.filter("doc_id % 3 > 0"),
        "source",
        "lang",
        max_training_rows=200,
    )
    holdout_df = scored_df.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    keep_rates = dict(
        holdout_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.1


def test_every_document_gets_a_quality_score(spark, any_data):
    scored_df = document_quality(spark, any_data).filter(
        "score BETWEEN 0 AND 1 AND kept IS NOT NULL"
    )
    assert to_multiset(scored_df, "doc_id") == to_multiset(
        read_input(spark, any_data, "documents"), "doc_id"
    )


@pytest.mark.parametrize(
    "labels", [[], [(5, 1), (5, None), (8, 1), (8, 1), (None, 0), (404, 0)]]
)
def test_classifier_handles_edge_case_rows(spark, labels):
    scored_df = classify_quality(
        make_edge_case_corpus(spark),
        make_df(spark, LABEL_SCHEMA, labels),
        "source",
        "lang",
    )
    assert to_multiset(
        scored_df.filter("score BETWEEN 0 AND 1"), "doc_id"
    ) == to_multiset([row[:1] for row in EDGE_CASE_ROWS])
    assert {(1, False), (2, False), (3, False), (5, True), (8, True)} <= set(
        to_multiset(scored_df, "doc_id", "kept")
    )


def test_classifier_handles_empty_input(spark):
    assert classify_quality(
        corpus(spark, []), make_df(spark, LABEL_SCHEMA, [(1, 1)]), "source", "lang"
    ).isEmpty()
