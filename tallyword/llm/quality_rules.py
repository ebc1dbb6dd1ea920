"""Outlier detection on document text statistics, grouped by language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    lit,
    log1p,
    sqrt,
    try_divide,
    var_pop,
    xxhash64,
    zeroifnull,
)

from tallyword.functions.draws import KeyedRandom
from tallyword.llm.repeated_rows import with_copy_numbers
from tallyword.llm.robust_covariance import (
    RobustCovariance,
    chi_squared_quantile,
    shrink_estimates,
)
from tallyword.llm.steps import stored
from tallyword.llm.text_statistics import STATISTICS, share, text_statistics
from tallyword.operators.joins import join_lookup

# Grouping columns for each level of the hierarchy, from coarsest to finest.
_GROUPING_LEVELS = {"corpus": [], "language": ["lang"], "own": ["lang", "source"]}
_MIN_STDDEV = 1e-3


def reject_outliers(
    documents: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    false_positive_rate: float = 1e-4,
    prior_rows: float = 100,
    ridge: float = 0.1,
    block_rows: int = RobustCovariance.block_rows,
) -> DataFrame:
    """Flag outlier documents (doc_id, text, lang, source) using two fixed rules and robust Mahalanobis distance.

    The output columns are doc_id, the text statistics, base_failed (too few words, or too many in repeated runs),
    distance and kept. Location and covariance are estimated per language and source from all documents that pass the
    fixed rules. With normally distributed features, a document is rejected with probability `false_positive_rate`.

    The same shrinkage applies to groups of every size. The estimate for n documents shrinks toward the language
    estimate with weight `prior_rows` / (n + `prior_rows`), and each language likewise shrinks toward the corpus. A
    fraction `ridge` of each feature's corpus variance is added to its variance in every group. For sparse features,
    such as duplicate lines, the corpus variance is divided by the fraction of documents with a nonzero value.

    A null language or source forms its own group. Null or empty text has no words and fails the fixed rules. Long texts
    are not truncated. Distances are null only if no document passes the fixed rules, and empty input returns no rows.
    Duplicate rows are counted separately, and identical texts in a group get the same result, with or without a doc_id.
    Other columns are ignored. Each task holds at most about `block_rows` rows of a group.
    """
    if prior_rows <= 0 or ridge < 0:
        raise ValueError("prior_rows must be positive and ridge not negative")
    group_keys = [
        KeyedRandom(columns).bits(level).alias(level)
        for level, columns in _GROUPING_LEVELS.items()
    ]
    n_words = col("n_words")
    features = _normalized_features()
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    text_stats = stored(
        text_statistics(documents, ["doc_id", *group_keys]), "text-statistics"
    )
    df = text_stats.withColumns({"base_failed": base_failed, "point": array(*features)})
    variance_exprs = (
        try_divide(var_pop(feature), avg((feature != 0).cast("int")))
        for feature in features
    )
    n_passed, *variances = (
        df.filter("NOT base_failed")
        .agg(count("*"), *map(zeroifnull, variance_exprs))
        .first()
    )
    stddev_floors = tuple(
        max(_MIN_STDDEV, round((ridge * variance) ** 0.5, 9)) for variance in variances
    )
    estimator = RobustCovariance(stddev_floors, block_rows=block_rows)

    passed = with_copy_numbers(df.filter("NOT base_failed"))
    salt = xxhash64("doc_id", *STATISTICS, "copy")
    points = passed.select(
        explode(array(*_GROUPING_LEVELS)).alias("group"), salt.alias("salt"), "point"
    )
    groups = text_stats.select(*_GROUPING_LEVELS).filter(lit(n_passed > 0)).distinct()
    joined = join_lookup(
        df, shrink_estimates(groups, estimator.fit(points), prior_rows), "own", "left"
    )

    cutoff = chi_squared_quantile(1 - false_positive_rate, len(stddev_floors)) ** 0.5
    scored = joined.select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        sqrt(estimator.squared_distance()).alias("distance")
    )
    return scored.withColumn("kept", ~col("base_failed") & (col("distance") <= cutoff))


def _normalized_features() -> list[Column]:
    """Return text statistics transformed to be approximately normally distributed."""
    return [
        log1p("n_words"),
        log1p(share("word_chars", "n_words")),
        share("n_short_words", "n_words"),
        sqrt(share("n_symbols", "word_chars")),
        sqrt(share("n_capitals", "word_chars")),
        share("n_distinct_words", "n_words"),
        sqrt(share("n_dup_lines", "n_lines")),
    ]
