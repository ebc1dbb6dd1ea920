"""A small n-gram language model trained on prompt-completion pairs.

The n-gram counts are stored in a table. Inference joins the distinct prompts to that table.
"""

from collections import Counter
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    asc,
    avg,
    coalesce,
    col,
    concat,
    desc,
    explode,
    inline,
    lit,
    md5,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from tallyword.functions.numbers import zero_if_null, safe_divide
from tallyword.functions.text import words
from tallyword.operators.joins import join_lookup
from tallyword.operators.partitioning import run_concurrently, spread
from tallyword.operators.ranking import first_per_group
from tallyword.session import ship_package
from tallyword.sources.model_store import ModelStore
from tallyword.sources.workspace import materialize

# Words are never empty, so the empty string can serve as both the start/end token and the wildcard prompt key.
_BOUNDARY = _ANY_PROMPT = ""
_CONTEXT = ["prompt_key", "context"]
_COUNTS_SCHEMA = "prompt_key string, context string, word string, count bigint"


def fine_tune(
    train_df: DataFrame,
    eval_df: DataFrame,
    store: ModelStore,
    name: str,
    memories: Sequence[int] = (2,),
    per: str = "prompt",
    **details,
) -> None:
    """Train one candidate model per context size in `memories`, and save the best on `eval_df` under `name`.

    A candidate predicts each word from the prompt and that many preceding words. It is scored by word-level F1 against
    the reference completion, macro-averaged over the `per` column; ties go to the earlier candidate. All scores are
    saved as eval_f1 along with any extra `details`, and the best model's next-word accuracy is recorded.
    """

    def train_candidate(context_size: int) -> tuple[float, str]:
        counts = _count_continuations(train_df, context_size)
        path = store.new_path()
        with_backoff = counts.withColumn(
            "prompt_key", explode(array("prompt_key", lit(_ANY_PROMPT)))
        )
        with_backoff.groupBy(*_CONTEXT, "word").agg(
            F.sum("count").alias("count")
        ).write.parquet(path)
        return (
            word_f1(
                _generate_completions(eval_df, path, context_size, "reply"),
                "reply",
                "completion",
                per,
            ),
            path,
        )

    scores, paths = zip(
        *run_concurrently(
            store.spark,
            [partial(train_candidate, context_size) for context_size in memories],
        )
    )
    path, context_size = (
        values[scores.index(max(scores))] for values in (paths, memories)
    )
    store.save(
        name,
        {
            "path": path,
            "memory": context_size,
            "eval_f1": dict(zip(map(str, memories), scores)),
            **details,
        },
    )
    store.record(
        name,
        _evaluate(
            store.spark.read.schema(_COUNTS_SCHEMA).parquet(path),
            _count_continuations(eval_df, context_size),
        ),
    )


def word_f1(df: DataFrame, prediction_col: str, reference_col: str, per: str) -> float:
    """Return the F1 score between the word sets of two columns, macro-averaged over the `per` column."""
    predicted, reference = (
        array_distinct(words(coalesce(column, lit(""))))
        for column in (prediction_col, reference_col)
    )
    f1 = zero_if_null(
        safe_divide(
            2 * size(array_intersect(predicted, reference)),
            size(predicted) + size(reference),
        )
    )
    return round(
        df.groupBy(per).agg(avg(f1).alias("f1")).agg(avg("f1")).first()[0] or 0.0, 9
    )


def with_completion(
    df: DataFrame, store: ModelStore, name: str, output_col: str
) -> DataFrame:
    """Add a completion of the `prompt` column from the latest model saved under `name`. Null prompts yield null.

    Decoding is greedy and never truncated. Each transition is used at most once, which prevents infinite loops. A
    prompt not seen in training backs off to the counts aggregated over all prompts. `df` is read twice.
    """
    details = store.details(name)
    return _generate_completions(df, details["path"], details["memory"], output_col)


def _generate_completions(
    df: DataFrame, path: str, context_size: int, output_col: str
) -> DataFrame:
    ship_package(df.sparkSession)
    counts = df.sparkSession.read.schema(_COUNTS_SCHEMA).parquet(path)
    keyed = df.withColumn("_prompt", md5("prompt"))
    known_prompts = (
        counts.filter(col("word") == _BOUNDARY).select("prompt_key").distinct()
    )
    prompts = (
        keyed.select("_prompt")
        .dropna()
        .distinct()
        .join(known_prompts, col("_prompt") == col("prompt_key"), "left")
    )
    prompts = prompts.fillna(_ANY_PROMPT, ["prompt_key"])

    def generate(transitions: pa.Table) -> pa.Table:
        return pa.table(
            {
                "prompt_key": transitions["prompt_key"][:1],
                output_col: [_greedy_reply(transitions, context_size)],
            }
        )

    matched_counts = counts.join(prompts, "prompt_key", "semi")
    replies = matched_counts.groupBy("prompt_key").applyInArrow(
        generate, f"prompt_key string, {output_col} string"
    )
    reply_lookup = materialize(
        prompts.join(replies, "prompt_key").drop("prompt_key"), "replies"
    )
    return join_lookup(keyed, reply_lookup, "_prompt", "left").drop("_prompt")


def _greedy_reply(transitions: pa.Table, context_size: int) -> str:
    transitions = transitions.sort_by([("count", "descending"), ("word", "ascending")])
    tokens = [_BOUNDARY] * context_size
    visit_counts = Counter()
    while True:
        context = " ".join(tokens[-context_size:])
        next_candidate = (
            transitions["word"]
            .filter(pc.equal(transitions["context"], context))
            .slice(visit_counts[context], 1)
        )
        visit_counts[context] += 1
        [word] = next_candidate.to_pylist() or [_BOUNDARY]
        if word == _BOUNDARY:
            return " ".join(tokens[context_size:])
        tokens.append(word)


def _order_by_frequency() -> list[Column]:
    return [desc("count"), asc("word")]


def _count_continuations(pairs: DataFrame, context_size: int) -> DataFrame:
    """Count, per prompt, how often each word or end token follows each context of `context_size` words."""
    tokens = regexp_extract_all("completion", lit(r"\S+"), 0)
    padded = concat(lit([_BOUNDARY] * context_size), tokens, lit([_BOUNDARY]))

    def build_ngram(word: Column, index: Column) -> Column:
        return struct(
            array_join(F.slice("said", index + 1, context_size), " ").alias("context"),
            word.alias("word"),
        )

    completions = spread(pairs).select(
        md5("prompt").alias("prompt_key"), padded.alias("said")
    )
    ngrams = transform(F.slice("said", context_size + 1, size("said")), build_ngram)
    return (
        completions.select("prompt_key", inline(ngrams))
        .groupBy(*_CONTEXT, "word")
        .count()
    )


def _evaluate(counts: DataFrame, eval_counts: DataFrame) -> DataFrame:
    """Compute top-1 next-word accuracy on held-out data, along with the most-frequent-word baseline."""
    predictions = first_per_group(counts, _CONTEXT, _order_by_frequency()).select(
        *_CONTEXT, col("word").alias("guess")
    )
    correct_count = when(col("word") == col("guess"), col("count")).otherwise(0)
    per_word = (
        eval_counts.join(predictions, _CONTEXT, "left")
        .groupBy("word")
        .agg(F.sum("count").alias("count"), F.sum(correct_count).alias("guessed"))
    )
    return per_word.agg(
        zero_if_null(F.sum("count")).alias("eval_rows"),
        safe_divide(F.sum("guessed"), F.sum("count")).alias("accuracy"),
        safe_divide(F.max("count"), F.sum("count")).alias("baseline_accuracy"),
    )
