"""Text classification from a table of weighted cues (unigrams and bigrams). The table may be of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    explode,
    lit,
    md5,
    struct,
    unhex,
)

from tallyword.functions.columns import ColumnOrName
from tallyword.functions.text import append_bigrams, remove_negated_phrases, words
from tallyword.operators.joins import join_lookup
from tallyword.operators.partitioning import spread
from tallyword.sources.workspace import materialize

# Added to every text, so its label is the default when no other cue matches.
BIAS_CUE = ""


def extract_cues(text: ColumnOrName) -> Column:
    """Return the distinct unigrams and bigrams of a text."""
    return array_distinct(append_bigrams(words(text)))


def with_best_label(
    df: DataFrame, text: Column, weights: DataFrame, output_col: str
) -> DataFrame:
    """Add the label with the highest score: its prior plus the summed weights of the text's cues. `df` is read twice.

    `weights` is a materialized table of cue, label, weight, prior and precedence. All numbers are integers so that
    sums are exact. Ties go to the lowest precedence. The label is null if the text is null or `weights` is empty.
    """
    keyed = df.withColumn("_digest", unhex(md5(text)))
    distinct_texts = spread(
        keyed.select("_digest", text.alias("_text")).dropDuplicates(["_digest"])
    )
    cues = distinct_texts.select(
        "_digest", explode(array_append(extract_cues("_text"), BIAS_CUE)).alias("cue")
    )
    scores = (
        join_lookup(cues, weights, "cue")
        .groupBy("_digest", "label", "precedence")
        .agg((F.sum("weight") + F.max("prior")).alias("score"))
    )
    best_labels = scores.groupBy("_digest").agg(
        F.min(struct(-col("score"), "precedence", "label"))["label"].alias(output_col)
    )
    return join_lookup(
        keyed, materialize(best_labels, "labels"), "_digest", "left"
    ).drop("_digest")


def classify_by_examples(
    df: DataFrame, text: Column, examples: DataFrame, output_col: str
) -> DataFrame:
    """Classify each text from a table of `examples` (label, text, precedence), like the `by_examples` classifier.

    A cue counts toward a label only if it is unique to that label's name or examples. Negated phrases are ignored.
    """
    labels = examples.groupBy("label").agg(F.min("precedence").alias("precedence"))
    training_texts = examples.select("label", "text").union(
        labels.select("label", col("label").alias("text"))
    )
    discriminative_cues = (
        training_texts.select("label", explode(extract_cues("text")).alias("cue"))
        .groupBy("cue")
        .agg(F.min("label").alias("label"), F.max("label").alias("last_label"))
        .filter("label = last_label")
        .join(labels, "label")
        .select("label", "precedence", "cue", lit(1).alias("weight"))
    )
    fallback = (
        labels.orderBy("precedence", "label")
        .limit(1)
        .select("*", lit(BIAS_CUE), lit(0))
    )
    weights = materialize(
        discriminative_cues.union(fallback).withColumn("prior", lit(0)), "cues"
    )
    return with_best_label(df, remove_negated_phrases(text), weights, output_col)
