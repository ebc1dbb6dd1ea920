"""Translate call transcripts to English, then enrich, classify and report on them."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from tallyword.functions.columns import bind_once
from tallyword.functions.numbers import percentage
from tallyword.functions.text import has_letter
from tallyword.models.classification import Classifier, Label, by_examples, classify
from tallyword.models.sentiment import SentimentModel, lexicon_sentiment
from tallyword.models.summary import Summarizer, key_sentences
from tallyword.models.translation import ENGLISH, GlossaryTranslator, Translator
from tallyword.operators.cue_scores import classify_by_examples
from tallyword.operators.partitioning import spread
from tallyword.sources.deliveries import sync_table
from tallyword.sources.inputs import read_input, read_lookup
from tallyword.sources.table import Table
from tallyword.sources.workspace import materialize, new_folder

INTENTS = (
    Label(
        "refund", "money back", ("repay", "reimburse", "return payment", "full amount")
    ),
    Label("replacement", "new goods", ("replace", "exchange", "swap", "send another")),
)
INTENT_TASK = "Say how the caller wants the complaint to be settled."


def build_glossary_translator(spark: SparkSession, data_dir: str) -> GlossaryTranslator:
    """Build the baseline translator from the manually maintained glossary lookup."""
    return GlossaryTranslator(
        read_lookup(
            spark,
            data_dir,
            "glossary",
            code="code",
            word="name",
            english="detail",
            language="extra",
        )
    )


def translate_to_english(calls: DataFrame, translator: Translator) -> DataFrame:
    """Add en_transcript and words_replaced. The logged language is often missing or wrong, so it is not used."""
    translated_df = translator(spread(calls), "transcript", "_english", None, ENGLISH)
    new_columns = {
        "en_transcript": col("_english.text"),
        "words_replaced": col("_english.words_replaced"),
    }
    return translated_df.withColumns(new_columns).drop("_english")


def summarize_caller(transcript: Column) -> Column:
    """Extract key sentences from the customer's lines, or from all lines if there are none, as a baseline summary."""
    customer_text = array_join(
        regexp_extract_all(transcript, lit(r"(?im)^\h*customer:(.*)")), "\n"
    )
    return key_sentences(
        bind_once(
            customer_text,
            lambda text: when(has_letter(text), text).otherwise(transcript),
        )
    )


def translate_transcripts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    translator: Translator | None = None,
) -> DataFrame:
    """Add English transcripts to the calls table in `out_dir`, creating it from the input if it does not exist."""
    calls_table = _sync_translated_table(spark, data_dir, out_dir, translator)
    return calls_table.read().select("call_id", "en_transcript", "words_replaced")


def enrich_transcripts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    translator: Translator | None = None,
    sentiment: SentimentModel = lexicon_sentiment,
    classifier: Classifier = by_examples,
    summarizer: Summarizer = summarize_caller,
) -> DataFrame:
    """Add English text, sentiment, intent and a summary to the stored calls.

    Each stage commits a new table version, so a rerun with the same `out_dir` resumes after the last completed stage.
    Completed stages rerun their models only on calls that have since been added or changed in the input.
    """
    calls_table = _sync_translated_table(spark, data_dir, out_dir, translator)
    valid_text = when(has_letter("en_transcript"), col("en_transcript"))

    def add_sentiment_and_intent(df: DataFrame) -> DataFrame:
        intent = classify(valid_text, INTENTS, classifier, INTENT_TASK)["label"]
        return df.withColumns({"sentiment": sentiment(valid_text), "intent": intent})

    _run_stage(calls_table, 2, add_sentiment_and_intent)
    _run_stage(
        calls_table,
        3,
        lambda df: df.withColumn("en_call_summary", summarizer(valid_text)["summary"]),
    )
    return calls_table.read().select(
        "call_id", "en_transcript", "sentiment", "intent", "en_call_summary"
    )


def translate_to_german(
    spark: SparkSession,
    data_dir: str,
    language: str = "German",
    source: str = ENGLISH,
    target: str = "de",
    translator: Translator | None = None,
) -> DataFrame:
    """Translate the calls logged in `language` to `source` and then to `target`, as a back-translation check."""
    translator = translator or build_glossary_translator(spark, data_dir)
    calls = spread(
        read_input(spark, data_dir, "call_transcripts").filter(
            col("language") == language
        )
    )
    forward_df = translator(calls, "transcript", "there", None, source).select(
        "call_id", col("there.text").alias("there")
    )
    return translator(
        materialize(forward_df, "translated-calls"), "there", "back", source, target
    ).select(
        "call_id",
        col("there").alias(f"{source}_transcript"),
        col("back.text").alias(f"{target}_transcript"),
    )


def product_complaint_report(
    spark: SparkSession, data_dir: str, translator: Translator | None = None
) -> DataFrame:
    """Count calls by product and damage type, including how many mention a refund or a replacement."""
    calls = read_input(spark, data_dir, "call_transcripts")
    lowercase_text = lower("en_transcript")
    return (
        translate_to_english(
            calls, translator or build_glossary_translator(spark, data_dir)
        )
        .groupBy("product", "damage_type")
        .agg(
            count("*").alias("calls"),
            count_if(lowercase_text.contains("refund")).alias("refund_calls"),
            count_if(lowercase_text.contains("replacement")).alias("replacement_calls"),
        )
        .withColumn(
            "percentage_of_product",
            percentage("calls", F.sum("calls").over(Window.partitionBy("product"))),
        )
    )


def classify_few_shot(
    spark: SparkSession,
    data_dir: str,
    labels: Sequence[Label] | None = None,
    task: str = INTENT_TASK,
    classifier: Classifier | None = None,
    translator: Translator | None = None,
) -> DataFrame:
    """Classify each call's English transcript using label descriptions and few-shot examples.

    By default, these come from the intent lookup and are joined to the calls, which scales to any number of examples.
    A custom `classifier` instead receives them with every transcript.
    """
    calls = read_input(spark, data_dir, "call_transcripts")
    english_df = translate_to_english(
        calls, translator or build_glossary_translator(spark, data_dir)
    ).select("call_id", "en_transcript")
    valid_text = when(has_letter("en_transcript"), col("en_transcript"))
    if labels is None and classifier is None:
        examples = read_intent_examples(spark, data_dir)
        labelled_df = classify_by_examples(
            materialize(english_df, "calls"), valid_text, examples, "label"
        )
    else:
        labels = read_intent_labels(spark, data_dir) if labels is None else labels
        labelled_df = english_df.withColumn(
            "label",
            classify(valid_text, labels, classifier or by_examples, task)["label"],
        )
    return labelled_df.select("call_id", "label")


def read_intent_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the intent lookup as label, text, kind (description or example) and precedence."""
    lookup_df = read_lookup(
        spark,
        data_dir,
        "intent_example",
        precedence="code",
        text="name",
        label="detail",
        kind="extra",
    )
    return lookup_df.dropna(subset=["label"])


def read_intent_labels(spark: SparkSession, data_dir: str) -> list[Label]:
    """Build labels from the intent lookup, ordered by the precedence of each label's first entry."""
    entries = read_intent_examples(spark, data_dir).orderBy("precedence").collect()
    texts_by_label = {entry.label: ([], []) for entry in entries}
    for entry in entries:
        descriptions, examples = texts_by_label[entry.label]
        if entry.text:
            (descriptions if entry.kind == "description" else examples).append(
                entry.text
            )
    return [
        Label(name, " ".join(descriptions), tuple(examples))
        for name, (descriptions, examples) in texts_by_label.items()
    ]


def _sync_translated_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    translator: Translator | None,
) -> Table:
    """Sync the calls table with the input, unless another job created it, then run stage 1 (translation)."""
    calls_table = Table(
        spark, f"{out_dir or new_folder(spark, 'calls')}/call_transcripts"
    )
    if not calls_table.exists():
        calls_table.replace(
            read_input(spark, data_dir, "call_transcripts"), follows_input=True
        )
    elif calls_table.version().notes.get("follows_input"):
        sync_table(
            calls_table,
            read_input(spark, data_dir, "call_transcripts"),
            "call_id",
            lambda df: df,
            stages_done=0,
        )
    _run_stage(
        calls_table,
        1,
        lambda df: translate_to_english(
            df, translator or build_glossary_translator(spark, data_dir)
        ),
    )
    return calls_table


def _run_stage(
    calls_table: Table, stage: int, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Apply `transform` to the calls that have not completed `stage`, and record progress in the table metadata."""
    metadata = calls_table.version().notes

    def process_pending_rows(df: DataFrame) -> DataFrame:
        if metadata.get("furthest_stage", 0) < stage:
            return transform(df.withColumn("stages_done", lit(stage)))
        is_done = coalesce(col("stages_done") >= stage, lit(False))
        return df.filter(is_done).unionByName(
            transform(df.filter(~is_done).withColumn("stages_done", lit(stage)))
        )

    if metadata.get("stages_done", 0) < stage:
        calls_table.rewrite(
            process_pending_rows,
            stages_done=stage,
            furthest_stage=max(stage, metadata.get("furthest_stage", 0)),
        )
