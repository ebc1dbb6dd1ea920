"""Apply all text models to every call in a single SQL query."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallyword.models.nearest_example import by_jaccard
from tallyword.models.sentiment import make_word_count_sentiment
from tallyword.models.sql_functions import SqlModels
from tallyword.operators.partitioning import spread
from tallyword.plans.support.translation import INTENT_TASK, build_glossary_translator
from tallyword.sources.inputs import read_input, read_lookup

# The support team's custom models: keyword-based sentiment and nearest-neighbor intent classification.
CALL_MODELS = SqlModels(
    sentiment=make_word_count_sentiment(
        ("happy", "great", "friendly"), ("angry", "terrible", "disappointed")
    ),
    classifier=by_jaccard,
)

CALL_ANALYSIS = """
WITH english AS (
    SELECT call_id, translate_text(transcript, '', 'en') AS en_transcript FROM {calls}
)
SELECT call_id, en_transcript,
    summarize(en_transcript) AS summary,
    sentiment(en_transcript) AS sentiment,
    classify_text(en_transcript, 'intents', :task) AS intent,
    try_complete(:model, array(named_struct('role', 'user', 'content', en_transcript)), :options) AS reply
FROM english
"""


def call_analysis_sql(
    spark: SparkSession,
    data_dir: str,
    models: SqlModels = CALL_MODELS,
    model: str = "stand-in",
) -> DataFrame:
    """Translate, summarize, score, classify and generate a reply to each call using SQL functions backed by `models`.

    The functions remain registered in the session. If `models` has no translator, the curated glossary is used.
    The curated intent examples are registered as the 'intents' label set. A failed completion yields a null reply.
    """
    intent_examples = read_lookup(
        spark, data_dir, "intent_example", label="detail", text="name", kind="extra"
    )
    intents = intent_examples.selectExpr(
        "label", "text", "kind <=> 'description' AS is_description"
    )
    translator = models.translator or build_glossary_translator(spark, data_dir)
    replace(
        models,
        translator=translator,
        label_sets={"intents": intents, **models.label_sets},
    ).register(spark)
    return spark.sql(
        CALL_ANALYSIS,
        args={"task": INTENT_TASK, "model": model, "options": '{"max_tokens": 10}'},
        calls=spread(read_input(spark, data_dir, "call_transcripts")),
    )
