"""Document quality scoring that combines a text classifier with site priors, using hierarchical empirical Bayes.

The rate of good documents under a path has a beta prior centred on its host's rate, which in turn has a prior centred
on the corpus rate. The prior strength at each level is estimated from all sites. Small sites shrink toward their
parent, while large ones are dominated by their own data. The classifier's likelihood ratio then updates that prior.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    lower,
    regexp_extract,
    sqrt,
    try_divide,
    try_parse_url,
    xxhash64,
)

from tallyword.functions.columns import ColumnOrName, as_column
from tallyword.functions.draws import KeyedRandom
from tallyword.llm.steps import stored
from tallyword.llm.text_statistics import share, text_statistics
from tallyword.operators.joins import join_lookup

# Bounds on the prior strength, as a pseudo-count of documents. Rates are also clipped away from 0 and 1.
_PRIOR_STRENGTH_BOUNDS = 2.0, 1e6
_MIN_RATE = 1e-4


def parse_site(url: ColumnOrName) -> tuple[Column, Column]:
    """Return the lowercased host and first path segment of a URL. Both are null if the URL cannot be parsed."""
    host, path = (try_parse_url(as_column(url), lit(part)) for part in ("HOST", "PATH"))
    return lower(host), regexp_extract(path, "^/([^/]*)/", 1)


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: ColumnOrName,
    path: ColumnOrName,
    threshold: float = 0.5,
    max_training_rows: int = 50_000,
) -> DataFrame:
    """Score the quality of every document, given `labels` (doc_id, quality 0 or 1) for a subset.

    The output columns are doc_id, text_hash (`xxhash64`), text_score (classifier only), host_score (prior from the
    host's other paths), path_score (that prior updated with the path's other documents), score (all combined) and kept
    (score is at least `threshold`). The classifier is a logistic regression on text statistics, fitted on a hash-based
    sample of at most `max_training_rows` labelled rows. Site rates are aggregated over all documents, using the label
    where available and text_score otherwise.

    Null text is treated as empty, and text without words is never kept. A null host or path forms its own site. Null
    labels are ignored, and multiple labels for one id are averaged. Without labels, every score is 0.5. Duplicate rows
    are counted separately, and rows with a null doc_id are scored normally. Long texts are not truncated. Other columns
    are ignored, and empty input returns no rows.
    """
    site_keys = [
        KeyedRandom([host]).bits("host").alias("host"),
        KeyedRandom([host, path]).bits("path").alias("path"),
    ]
    text_stats = text_statistics(
        documents, ["doc_id", xxhash64("text").alias("text_hash"), *site_keys]
    )
    mean_labels = labels.groupBy("doc_id").agg(
        avg(col("quality").cast("double")).alias("label")
    )
    df = stored(text_stats.join(mean_labels, "doc_id", "left"), "quality-features")

    classifier = _fit_classifier(df.filter("label IS NOT NULL"), max_training_rows)
    df = df.withColumn("log_odds", classifier.log_odds())
    df = df.withColumn("good", coalesce("label", _sigmoid(col("log_odds"))))
    priors, strength = _path_priors(df)
    df = join_lookup(
        df.select("doc_id", "text_hash", "n_words", "path", "log_odds", "good"),
        priors,
        "path",
    )

    path_score = _smoothed_rate(
        col("n_good") - col("good"), col("n") - 1, col("host_score"), strength
    )
    log_likelihood_ratio = col("log_odds") - classifier.prior_log_odds
    score = F.round(
        _sigmoid(log_likelihood_ratio + log(path_score / (1 - path_score))), 12
    )
    return df.select(
        "doc_id",
        "text_hash",
        _sigmoid(col("log_odds")).alias("text_score"),
        "host_score",
        path_score.alias("path_score"),
        score.alias("score"),
        ((score >= threshold) & (col("n_words") > 0)).alias("kept"),
    )


def _features() -> list[Column]:
    log_word_count = log1p("n_words")
    per_character = [
        share(name, "word_chars")
        for name in ("n_symbols", "n_capitals", "n_digits", "n_stops")
    ]
    per_word = [
        share(name, "n_words")
        for name in ("n_short_words", "n_distinct_words", "n_repeat_words", "n_lines")
    ]
    ratios = [*per_character, *per_word, share("n_dup_lines", "n_lines")]
    return [
        log_word_count,
        log1p(share("word_chars", "n_words")),
        *ratios,
        *map(sqrt, ratios),
    ]


@dataclass(frozen=True)
class _Classifier:
    intercept: float
    weights: list[float]
    prior_log_odds: float

    def log_odds(self) -> Column:
        return sum(
            (weight * feature for weight, feature in zip(self.weights, _features())),
            lit(self.intercept),
        )


def _fit_classifier(labelled: DataFrame, max_rows: int) -> _Classifier:
    # Pre-filter to slightly more than the sample size to keep the sort small.
    sample_key = KeyedRandom(["doc_id", "text_hash"]).fraction("training")
    sample = (
        labelled.filter(sample_key * labelled.count() < 1.1 * max_rows)
        .orderBy(sample_key)
        .limit(max_rows)
    )
    table = sample.select("label", array(*_features()).alias("features")).toArrow()
    if not len(table):
        return _Classifier(0.0, [], 0.0)
    labels = table["label"].to_numpy()
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    mean = features.mean(axis=0)
    scale = features.std(axis=0).clip(min=1e-2)
    intercept, *weights = _logistic_regression(
        np.insert((features - mean) / scale, 0, 1, axis=1), labels
    )
    weights = np.array(weights) / scale
    prior_odds = (labels.sum() + 1) / ((1 - labels).sum() + 1)
    return _Classifier(
        float(intercept - weights @ mean), weights.tolist(), float(np.log(prior_odds))
    )


def _logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the MAP weights under a standard normal prior, using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        return np.logaddexp(0, margins).sum() - labels @ margins + weights @ weights / 2

    weights = np.zeros(features.shape[1])
    while True:
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (features.T * predicted * (1 - predicted)) @ features + np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, features.T @ (labels - predicted) - weights)
        current_loss = loss(weights)
        while (improvement := current_loss - loss(weights + step)) < 0:
            step /= 2
        weights += step
        if improvement < 1e-8:
            return weights


def _path_priors(df: DataFrame) -> tuple[DataFrame, float]:
    """Return (path, n, n_good, host_score) for every path, and the prior strength of host_score."""
    aggregates = F.sum("n").alias("n"), F.sum("n_good").alias("n_good")
    observations = df.select(
        "host", "path", lit(1.0).alias("n"), col("good").alias("n_good")
    )
    path_counts = stored(observations.groupBy("host", "path").agg(*aggregates), "paths")
    host_counts = stored(path_counts.groupBy("host").agg(*aggregates), "hosts")
    n_total, n_good = host_counts.agg(*aggregates).fillna(0).first()
    corpus_rate = lit((n_good + 1) / (n_total + 2))

    leave_one_out_counts = col("host_good") - col("n_good"), col("host_n") - col("n")
    host_score = _smoothed_rate(
        *leave_one_out_counts, corpus_rate, _prior_strength(host_counts, corpus_rate)
    )
    joined_counts = join_lookup(
        path_counts, host_counts.toDF("host", "host_n", "host_good"), "host"
    )
    priors = stored(
        joined_counts.select("path", "n", "n_good", host_score.alias("host_score")),
        "path-priors",
    )
    return priors, _prior_strength(priors, col("host_score"))


def _prior_strength(site_counts: DataFrame, prior_mean: Column) -> float:
    """Estimate the beta prior's strength, as a pseudo-count of documents, from the overdispersion across sites."""
    n = col("n")
    excess_variance = (col("n_good") - n * prior_mean) ** 2 / (
        prior_mean * (1 - prior_mean)
    ) - n
    correlation = (
        site_counts.agg(try_divide(F.sum(excess_variance), F.sum(n * (n - 1)))).first()[
            0
        ]
        or 0.0
    )
    return float(np.clip(1 / max(correlation, 1e-9) - 1, *_PRIOR_STRENGTH_BOUNDS))


def _smoothed_rate(
    n_good: Column, n_total: Column, prior_mean: Column, strength: float
) -> Column:
    rate = (n_good + strength * prior_mean) / (n_total + strength)
    return least(greatest(rate, lit(_MIN_RATE)), lit(1 - _MIN_RATE))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
