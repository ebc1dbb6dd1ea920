"""Train a response model from unlabeled request/reply pairs.

A reply's key sentence (`gist`) is the one most strongly associated with the request, unlike greetings and signatures.
A per-channel classifier predicts it from the request, and the next-word model generates the reply around it.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    log,
    regexp_extract_all,
    struct,
    when,
)

from tallyword.functions.text import words
from tallyword.operators.fine_tuning import fine_tune, with_completion
from tallyword.operators.joins import join_lookup, union_all
from tallyword.operators.partitioning import run_concurrently, spread
from tallyword.operators.text_classifier import TextClassifier
from tallyword.sources.model_store import ModelStore
from tallyword.sources.workspace import materialize

_PAIR_COLUMNS = ["request", "channel", "completion"]
# Context length in words for each model version. If too short, replies drift into another sentence at e.g. "of the".
_CONTEXT_LENGTHS = (4, 3, 6)


def train_responder(
    train_df: DataFrame,
    eval_df: DataFrame,
    channels: Sequence[str],
    store: ModelStore,
    name: str,
) -> None:
    """Fit the models on (request, channel, completion) rows and save them under one name.

    Each version is evaluated on the held-out replies using only the request and channel, and the best one is kept.
    """
    prompt = concat("channel", lit(": "), "gist")
    examples = materialize(
        _with_key_sentence(train_df.select(_PAIR_COLUMNS).distinct()).withColumn(
            "prompt", prompt
        ),
        "gists",
    )

    def train_classifier(channel: str) -> str:
        channel_examples = examples.filter(col("channel") == channel)
        return TextClassifier.train(
            channel_examples, "request", "prompt", store.new_path()
        ).path

    paths = dict(
        zip(
            channels,
            run_concurrently(
                store.spark,
                [partial(train_classifier, channel) for channel in channels],
            ),
        )
    )
    eval_prompts = materialize(
        _with_prompt(eval_df.select(_PAIR_COLUMNS), paths), "eval-prompts"
    )
    fine_tune(
        examples,
        eval_prompts,
        store,
        name,
        _CONTEXT_LENGTHS,
        per="request",
        classifiers=paths,
    )


def with_response(
    requests: DataFrame, store: ModelStore, name: str, output_col: str
) -> DataFrame:
    """Add the named responder's reply to each row, or null if the request is null or the channel is unknown.

    Channels with no training examples fall back to what the model learned from the other channels.
    """
    prompts = _with_prompt(requests, store.details(name)["classifiers"])
    return with_completion(prompts, store, name, output_col).drop("prompt")


def _with_prompt(requests: DataFrame, classifier_paths: Mapping[str, str]) -> DataFrame:
    spark = requests.sparkSession
    channel = col("channel")
    predict_fns = [
        partial(
            TextClassifier(spark, path).predict,
            requests.filter(channel == name),
            "request",
            "prompt",
        )
        for name, path in classifier_paths.items()
    ]
    unmatched = requests.filter(
        channel.isNull() | ~channel.isin(*classifier_paths)
    ).withColumn("prompt", lit(None))
    fallback_prompt = when(isnotnull("request"), channel)
    predictions = union_all(run_concurrently(spark, predict_fns)).withColumn(
        "prompt", coalesce("prompt", fallback_prompt)
    )
    return predictions.unionByName(unmatched)


def _with_key_sentence(pairs: DataFrame) -> DataFrame:
    sentences = regexp_extract_all("completion", lit(r"[^\s.!?][^.!?\n]*[.!?]*"), 0)
    candidates = pairs.withColumn("gist", explode(array_distinct(sentences)))
    scored = join_lookup(
        candidates,
        _max_log_likelihood_ratio(candidates.select("request", "gist").distinct()),
        "gist",
    )
    return scored.groupBy(_PAIR_COLUMNS).agg(
        F.max(struct("dependence", "gist"))["gist"].alias("gist")
    )


def _max_log_likelihood_ratio(pairs: DataFrame) -> DataFrame:
    """Return each sentence's maximum log-likelihood ratio (Dunning, 1993) over the words in its requests."""
    # Add an empty-string sentinel to every request, so that its count is the sentence frequency.
    tokens = spread(pairs).select(
        "gist", explode(array_union(words("request"), lit([""]))).alias("word")
    )
    cooccurrences = materialize(
        tokens.groupBy("gist", "word").count(), "sentence-words"
    )
    sentence_counts = cooccurrences.filter("word = ''").select(
        "gist", col("count").alias("of_sentence")
    )
    word_counts = cooccurrences.groupBy("word").agg(F.sum("count").alias("of_word"))
    total = sentence_counts.agg(F.sum("of_sentence")).scalar()

    observed = col("count")
    expected = col("of_word") / total * col("of_sentence")
    llr = when(
        observed > expected, observed * log(observed / expected) - observed + expected
    ).otherwise(0)
    scored = (
        cooccurrences.join(sentence_counts, "gist")
        .join(word_counts, "word")
        .select("gist", llr.alias("dependence"))
    )
    return materialize(
        scored.groupBy("gist").agg(F.max("dependence").alias("dependence")), "sentences"
    )
