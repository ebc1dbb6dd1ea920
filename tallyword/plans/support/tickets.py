"""Generate support ticket responses with a large model and distill it into smaller models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import btrim, coalesce, col, concat, lit, lower, trim, when

from tallyword.functions.draws import DEFAULT_SEED
from tallyword.functions.text import count_spaces, has_letter
from tallyword.models.classification import Classifier, by_label_words, classify
from tallyword.models.stand_ins import END_OF_INSTRUCTION
from tallyword.operators.completion import (
    STUB_COMPLETER,
    CallConfig,
    Completer,
    build_chat_messages,
    reply_cache_path,
)
from tallyword.operators.label_pipeline import LabelPipeline
from tallyword.operators.partitioning import spread
from tallyword.operators.responder import train_responder, with_response
from tallyword.operators.sampling import store_split, assign_train_eval_split
from tallyword.operators.text_classifier import label_scores, train_and_predict_labels
from tallyword.sources.inputs import read_input
from tallyword.sources.model_store import ModelStore
from tallyword.sources.table import Table
from tallyword.sources.workspace import materialize, new_folder

# Labels for ticket classification. Ties resolve to the label listed first.
TICKET_CATEGORIES = (
    "Roaming fees",
    "Slow data speed",
    "Lost phone",
    "Add new line",
    "Closing account",
)

# The two contact_preference values and their response length thresholds, measured in spaces.
TEXT_MESSAGE = "Text Message"
MAX_SPACES_IN_TEXT_MESSAGE = 25
EMAIL, MIN_SPACES_IN_EMAIL = "Email", 31

RESPONSE_INSTRUCTION = (
    "Below are a mobile customer's request, its subject and the channel on which they want to hear from us. "
    "Solve their problem in one message for that channel: under 25 words for a text, up to 100 for an email."
)
TRAINING_INSTRUCTION = "Answer the customer."


def fits_channel(
    response_col: str = "response", channel_col: str = "contact_preference"
) -> Column:
    """Check whether a response is short enough for a text message or long enough for an email. Never null."""
    space_count = count_spaces(response_col)
    is_valid_text = (col(channel_col) == TEXT_MESSAGE) & (
        space_count <= MAX_SPACES_IN_TEXT_MESSAGE
    )
    is_valid_email = (col(channel_col) == EMAIL) & (space_count >= MIN_SPACES_IN_EMAIL)
    return coalesce(is_valid_text | is_valid_email, lit(False))


def training_prompt() -> Column:
    """Build the short prompt for a training pair."""
    prefix = lit(f"{TRAINING_INSTRUCTION} Contact preference: ")
    return concat(prefix, "contact_preference", lit(" "), "ticket_category")


def categorize_tickets(
    tickets: DataFrame, labels: Sequence[str], classifier: Classifier
) -> DataFrame:
    """Add `ticket_category` and materialize the result so that downstream steps do not rerun the classifier."""
    category = classify(col("request"), labels, classifier)["label"].alias(
        "ticket_category"
    )
    return materialize(
        spread(tickets).select("ticket_id", "request", category, "contact_preference"),
        "categories",
    )


def generate_responses(
    categorized: DataFrame,
    instruction: str,
    model: str,
    completer: Completer,
    cache_path: str | None,
) -> DataFrame:
    """Generate a response for each ticket. Tickets with a null prompt field are not sent to the model.

    Returns ticket_id, ticket_category, contact_preference and response.
    """
    prompt = concat(
        lit(instruction + END_OF_INSTRUCTION),
        "request",
        "ticket_category",
        "contact_preference",
    )
    return _select_responses(
        completer.complete(
            categorized,
            build_chat_messages(prompt),
            CallConfig(model),
            store=cache_path,
        )
    )


def store_training_set(
    teacher_responses: DataFrame,
    out_dir: str,
    append: bool = False,
    seed: int = DEFAULT_SEED,
) -> list[DataFrame]:
    """Write the `responses` that fit their channel and the derived `pairs`; return the `train` and `eval` splits."""
    spark = teacher_responses.sparkSession
    response_table = Table(spark, f"{out_dir}/responses")
    (response_table.append if append else response_table.replace)(
        teacher_responses.filter(fits_channel())
    )
    formatted = response_table.read().select(
        "ticket_id",
        training_prompt().alias("prompt"),
        col("response").alias("completion"),
    )
    pairs = Table(spark, f"{out_dir}/pairs").replace(formatted.distinct())
    return store_split(
        pairs.withColumn("split", assign_train_eval_split(pairs.columns, seed=seed)),
        out_dir,
    )


def ticket_responses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    instruction: str = RESPONSE_INSTRUCTION,
    labels: Sequence[str] = TICKET_CATEGORIES,
    model: str = "continuation",
    classifier: Classifier = by_label_words,
    completer: Completer = STUB_COMPLETER,
) -> DataFrame:
    """Classify each ticket and generate an email or text message response."""
    categorized = categorize_tickets(
        read_input(spark, data_dir, "support_tickets"), labels, classifier
    )
    return generate_responses(
        categorized, instruction, model, completer, reply_cache_path(out_dir)
    )


def compare_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models: Sequence[str] = ("small", "large", "tuned"),
    completer: Completer = STUB_COMPLETER,
) -> DataFrame:
    """Send every request to each model and flag the responses whose length fits the customer's channel."""
    tickets = read_input(spark, data_dir, "support_tickets")
    configs = {model: CallConfig(model) for model in models}
    completions = completer.complete_each(
        tickets,
        build_chat_messages("request"),
        configs,
        "model",
        store=reply_cache_path(out_dir),
    )
    responses = completions.select(
        "ticket_id", "contact_preference", "model", "completion.response"
    )
    return responses.withColumn("fits_channel", fits_channel())


def finetune_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    teacher: str = "continuation",
    classifier: Classifier = by_label_words,
    completer: Completer = STUB_COMPLETER,
    append: bool = False,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build a fine-tuning dataset from teacher responses that fit their channel, with an 80/20 train/eval split.

    Writes the tables `responses` (overwritten unless `append` is set), `pairs`, `train` and `eval`, and returns
    the union of the last two. Rerunning with the same `out_dir` reuses the cached teacher responses.
    """
    out_dir = out_dir or new_folder(spark, "finetune")
    categorized = categorize_tickets(
        _filter_trainable_tickets(read_input(spark, data_dir, "support_tickets")),
        TICKET_CATEGORIES,
        classifier,
    )
    teacher_responses = generate_responses(
        categorized, RESPONSE_INSTRUCTION, teacher, completer, reply_cache_path(out_dir)
    )
    train_df, eval_df = store_training_set(teacher_responses, out_dir, append, seed)
    return train_df.unionByName(eval_df)


def finetune_response_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = "ticket-responder",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a small model on a teacher's replies to past requests, then load it by name to answer all tickets.

    Pairs are the `reply_examples` rows whose reply fits its channel. They are written to `responder/train` and
    `responder/eval`, with identical requests in the same split. The candidate with the best eval score is saved.

    Returns one row per pair and per ticket, with its split: train, eval or ticket. Eval and ticket rows get the
    model's full response unless the request or contact preference is missing. Any preference other than text
    message is treated as email.
    """
    out_dir = out_dir or new_folder(spark, "finetune")
    prefers_text = lower(trim("contact_preference")) == TEXT_MESSAGE.lower()
    channel = when(prefers_text, TEXT_MESSAGE).when(~prefers_text, EMAIL)
    examples = read_input(spark, data_dir, "reply_examples").withColumnRenamed(
        "reply", "completion"
    )
    pairs = examples.filter(
        has_letter("request") & has_letter("completion") & fits_channel("completion")
    )
    pairs = pairs.withColumns(
        {"channel": channel, "split": assign_train_eval_split(["request"], seed=seed)}
    )
    train_df, eval_df = store_split(pairs, f"{out_dir}/responder")
    model_store = ModelStore(spark, f"{out_dir}/models")
    train_responder(train_df, eval_df, [TEXT_MESSAGE, EMAIL], model_store, name)

    tickets = read_input(spark, data_dir, "support_tickets").withColumns(
        {"channel": channel, "split": lit("ticket")}
    )
    predictions = with_response(
        eval_df.unionByName(tickets, allowMissingColumns=True),
        model_store,
        name,
        "response",
    )
    category = classify(col("request"), TICKET_CATEGORIES, by_label_words)[
        "label"
    ].alias("ticket_category")
    combined_df = train_df.unionByName(predictions, allowMissingColumns=True)
    return combined_df.select(
        "split",
        "example_id",
        "ticket_id",
        "request",
        "contact_preference",
        category,
        "response",
    )


def distill_ticket_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str = "ticket-categories",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train a small classifier on teacher-labelled tickets and apply it to all tickets.

    The classifier is a Spark ML pipeline whose smoothing parameter is tuned on a subset of the training rows.
    """
    tickets = read_input(spark, data_dir, "support_tickets").select(
        "ticket_id", "request", "teacher_label"
    )
    output_path = out_dir or new_folder(spark, "distillation")
    return train_and_predict_labels(
        tickets,
        "request",
        "teacher_label",
        "predicted_label",
        name,
        output_path,
        seed,
        LabelPipeline,
    )


def ticket_classifier_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the distilled ticket classifier's precision and recall per category on the held-out eval split."""
    eval_df = distill_ticket_classifier(spark, data_dir, out_dir).filter(
        col("split") == "eval"
    )
    return label_scores(eval_df, "teacher_label", "predicted_label")


def _filter_trainable_tickets(tickets: DataFrame) -> DataFrame:
    """Keep only tickets eligible for the training set, to avoid paying for unusable teacher responses."""
    return tickets.filter(
        col("request").isNotNull() & col("contact_preference").isin(TEXT_MESSAGE, EMAIL)
    )


def _select_responses(completions: DataFrame) -> DataFrame:
    response = btrim("completion.response", lit("\n")).alias("response")
    return completions.select(
        "ticket_id", "ticket_category", "contact_preference", response
    )
