"""Derive labels and metrics from the raw text of calls and reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    inline,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from tallyword.functions.dates import month_start
from tallyword.functions.draws import DEFAULT_SEED
from tallyword.functions.text import has_letter
from tallyword.models import tokens
from tallyword.models.classification import Classifier, by_label_words, classify
from tallyword.models.language import LanguageDetector, common_word_language
from tallyword.models.sentiment import SentimentModel, lexicon_sentiment
from tallyword.operators.numbering import number_at_random
from tallyword.operators.partitioning import spread
from tallyword.operators.text_classifier import train_and_predict_labels
from tallyword.sources.inputs import read_input
from tallyword.sources.workspace import new_folder

# Damage labels for zero-shot classification of calls. Ties resolve to the label listed first.
DAMAGE_LABELS = ("missing price tags", "washed out color", "Broken zipper")


def classify_damage_label(
    spark: SparkSession,
    data_dir: str,
    labels: Sequence[str] = DAMAGE_LABELS,
    classifier: Classifier = by_label_words,
) -> DataFrame:
    """Assign a damage label to each call, with the classifier's score as `shared_words`."""
    calls = spread(read_input(spark, data_dir, "call_transcripts"))
    return calls.withColumn(
        "best", classify(col("transcript"), labels, classifier)
    ).select(
        "call_id",
        col("best.label").alias("damage_type_label"),
        col("best.score").alias("shared_words"),
    )


def damage_type_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = "damage-types",
) -> DataFrame:
    """Train a classifier on agent-labelled calls and predict the damage type for each readable transcript."""
    calls = read_input(spark, data_dir, "call_transcripts").select(
        "call_id", "transcript", "damage_type"
    )
    output_path = out_dir or new_folder(spark, "damage-types")
    return train_and_predict_labels(
        calls, "transcript", "damage_type", "predicted_type", name, output_path
    ).drop("transcript")


def detect_language(
    spark: SparkSession,
    data_dir: str,
    detector: LanguageDetector = common_word_language,
) -> DataFrame:
    """Detect each call's language from its transcript alone. The result is null if the text has no letters."""
    calls = spread(read_input(spark, data_dir, "call_transcripts"))
    language = when(has_letter("transcript"), detector(col("transcript")))
    return calls.select("call_id", language.alias("detected_language"))


def count_tokens(
    spark: SparkSession,
    data_dir: str,
    vocabularies: Sequence[str] = ("byte_bpe_50k", "piece_bpe_32k"),
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Count tokens per transcript and vocabulary to estimate the size and cost of model requests."""
    token_counts = [
        struct(
            lit(vocabulary).alias("vocabulary"),
            tokens.count_tokens(col("transcript"), vocabulary, vocabulary_dir).alias(
                "number_of_tokens"
            ),
        )
        for vocabulary in vocabularies
    ]
    calls = spread(read_input(spark, data_dir, "call_transcripts"))
    return calls.select("call_id", inline(array(*token_counts)))


def token_budget(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str = "byte_bpe_50k",
    context_window: int = 2_048,
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Estimate monthly token usage for sending calls to a model, billing duplicate transcripts only once.

    Returns per month: the number of calls with a transcript, their total tokens, billed_calls and billed_tokens for
    transcripts first seen that month, the maximum token count, and the number of calls exceeding `context_window`.
    Each distinct transcript is tokenized once.
    """
    calls = read_input(spark, data_dir, "call_transcripts").dropna(
        subset=["transcript"]
    )
    monthly_counts = calls.groupBy(
        "transcript", month_start("date_created").alias("month")
    ).count()
    # Sort by month, nulls last.
    sorted_counts = sort_array(
        collect_list(struct(isnull("month").alias("is_undated"), "month", "count"))
    )
    distinct_transcripts = spread(
        monthly_counts.groupBy("transcript").agg(sorted_counts.alias("uses"))
    )
    with_token_counts = distinct_transcripts.select(
        "uses",
        tokens.count_tokens(col("transcript"), vocabulary, vocabulary_dir).alias(
            "size"
        ),
    )
    call_count = col("use.count")
    token_count = col("size")
    is_first_month = col("place") == 0
    return (
        with_token_counts.select("size", posexplode("uses").alias("place", "use"))
        .groupBy("use.month")
        .agg(
            F.sum(call_count).alias("calls"),
            F.sum(call_count * token_count).alias("tokens"),
            count_if(is_first_month).alias("billed_calls"),
            F.sum(when(is_first_month, token_count).otherwise(0)).alias(
                "billed_tokens"
            ),
            F.max(token_count).alias("longest_call"),
            F.sum(when(token_count > context_window, call_count).otherwise(0)).alias(
                "overlong_calls"
            ),
        )
    )


def random_permutation(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each call a reproducible random position from 1 to n, for example as a labelling order."""
    calls = read_input(spark, data_dir, "call_transcripts").select("call_id")
    return number_at_random(calls, ["call_id"], "shuffled_position", seed)


def review_sentiment(
    spark: SparkSession, data_dir: str, model: SentimentModel = lexicon_sentiment
) -> DataFrame:
    """Return a sentiment score for each review's text alongside the stored label, which is often missing."""
    reviews = spread(read_input(spark, data_dir, "customer_reviews"))
    score = when(has_letter("review_text"), model(col("review_text")))
    return reviews.select(
        "review_id", "review_text", "sentiment", score.alias("sentiment_score")
    )
