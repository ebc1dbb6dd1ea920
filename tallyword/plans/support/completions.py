"""Run completion models on calls, tickets and chats.

Each job takes a model name and a `completer` that resolves it. If `out_dir` is set, replies are cached there
so that later runs incur costs only for new prompts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, regexp_count, when

from tallyword.functions.columns import expand_struct
from tallyword.functions.semi_structured import extract_json_strings
from tallyword.models.call_notes import CallNotes
from tallyword.models.chat import Options
from tallyword.operators.completion import (
    STUB_COMPLETER,
    CallConfig,
    Completer,
    build_chat_messages,
    reply_cache_path,
)
from tallyword.operators.conversations import complete_conversations
from tallyword.sources.inputs import read_input
from tallyword.sources.reply_log import ANSWERED, REJECTED
from tallyword.sources.table import Table
from tallyword.sources.workspace import materialize, new_folder

FOLLOW_UP_INSTRUCTION = "Read this support call. Does anyone still have to get back to the caller? Say YES or NO."
NOTES_INSTRUCTION = (
    "Write notes on this support call as one JSON object with the string members product_name, defect and summary. "
    "Keep the summary below 200 words."
)
SAMPLING_SETTINGS = {
    "warm": {"temperature": 0.9},
    "nucleus": {"top_p": 0.9},
    "short": {"temperature": 0.7, "max_tokens": 10},
    "single": {"max_tokens": 1},
}
# The stub provider throttles by attempt count rather than elapsed time, so a short backoff is enough.
_FAST_RETRY_COMPLETER = Completer(first_wait=0.002)


def flag_followups(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str = "follow-up-rules",
    completer: Completer = STUB_COMPLETER,
) -> DataFrame:
    """Flag calls that need follow-up. The flag is null when the model's one-word reply is neither yes nor no."""
    calls = read_input(spark, data_dir, "call_transcripts")
    completions = completer.complete(
        calls,
        build_chat_messages("transcript", FOLLOW_UP_INSTRUCTION),
        CallConfig(model, Options(max_tokens=1)),
        store=reply_cache_path(out_dir),
    )
    reply = col("completion.response")
    needs_followup = when(reply.rlike(r"(?i)\A\s*yes\s*\z"), True).when(
        reply.rlike(r"(?i)\A\s*no\s*\z"), False
    )
    return completions.select(
        "call_id", reply.alias("reply"), needs_followup.alias("followup_needed")
    )


def structured_summary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str = "call-notes",
    completer: Completer | None = None,
) -> DataFrame:
    """Summarize each call as JSON and extract the product, defect and summary into columns.

    The raw reply is retained because models can return invalid JSON. The default model learns product and
    defect names from the values logged by agents.
    """
    calls = read_input(spark, data_dir, "call_transcripts")
    completer = completer or Completer({"call-notes": CallNotes.learn(calls)})
    completions = completer.complete(
        calls,
        build_chat_messages("transcript", NOTES_INSTRUCTION),
        CallConfig(model),
        store=reply_cache_path(out_dir),
    )
    notes = extract_json_strings(
        "completion.response", ["product_name", "defect", "summary"]
    )
    return completions.select(
        "call_id", col("completion.response").alias("raw_reply"), expand_struct(notes)
    )


def complete_options(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str = "first-words",
    settings: Mapping[str, Mapping[str, object]] = SAMPLING_SETTINGS,
    completer: Completer = STUB_COMPLETER,
) -> DataFrame:
    """Generate a completion per call and named sampling setting (temperature, top_p, max_tokens) for comparison."""
    configs = {
        name: CallConfig(model, Options.of(options))
        for name, options in settings.items()
    }
    calls = read_input(spark, data_dir, "call_transcripts")
    completions = completer.complete_each(
        calls,
        build_chat_messages("transcript"),
        configs,
        "setting",
        store=reply_cache_path(out_dir),
        row_key=["call_id"],
    )
    token_count = regexp_count("completion.response", lit(r"\S+"))
    return completions.select(
        "call_id",
        "setting",
        "completion.response",
        token_count.alias("completion_tokens"),
    )


def try_complete(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models: Sequence[str] = ("stand-in", "stand-inn"),
    completer: Completer = STUB_COMPLETER,
) -> DataFrame:
    """Generate a completion per call and model, recording errors instead of failing the job.

    The second default model name is deliberately misspelled: an unknown model produces per-row errors like any
    other failed request.
    """
    configs = {model: CallConfig(model, Options(max_tokens=10)) for model in models}
    calls = read_input(spark, data_dir, "call_transcripts")
    completions = completer.complete_each(
        calls,
        build_chat_messages("transcript"),
        configs,
        "model",
        store=reply_cache_path(out_dir),
        strict=False,
    )
    has_error = col("completion.error").isNotNull()
    return completions.select(
        "call_id",
        "model",
        "completion.response",
        has_error.alias("failed"),
        "completion.error",
    )


def throttled_completion_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calls_per_second: float = 20_000,
    num_runs: int = 2,
    model: str = "busy",
    completer: Completer = _FAST_RETRY_COMPLETER,
) -> DataFrame:
    """Send each distinct support request to a throttling provider, rate limited to `calls_per_second`.

    The completer's own rate limit applies if it is lower. Each of the `num_runs` runs, and any later run with the
    same `out_dir`, sends only 'pending' requests and retries them with backoff. The rest are 'answered' or 'rejected'.
    The `request_states` table is overwritten after each run and includes the last error for unanswered requests.
    """
    if num_runs < 1:
        raise ValueError("there must be at least one run")
    out_dir = out_dir or new_folder(spark, "completions")
    throttled_completer = replace(
        completer,
        calls_per_second=min(
            calls_per_second, completer.calls_per_second or calls_per_second
        ),
    )
    tickets = read_input(spark, data_dir, "support_tickets").filter(
        isnotnull("request")
    )
    requests = materialize(
        tickets.groupBy("request").agg(count("*").alias("ticket_count")), "requests"
    )
    status = (
        when(col("status").isin(ANSWERED, REJECTED), col("status"))
        .otherwise("pending")
        .alias("status")
    )
    state_table = Table(spark, f"{out_dir}/request_states")
    for _ in range(num_runs):
        completions = throttled_completer.complete(
            requests,
            build_chat_messages("request"),
            CallConfig(model),
            store=reply_cache_path(out_dir),
            strict=False,
        )
        flattened = completions.select(
            *requests.columns, "completion.*"
        ).withColumnRenamed("run", "last_run")
        state_table.replace(
            flattened.select(
                *requests.columns, status, "attempts", "last_run", "response", "error"
            )
        )
    return state_table.read().drop("error")


def run_model_trial(
    spark: SparkSession,
    data_dir: str,
    num_rows: int = 10,
    model: str = "brief",
    completer: Completer = STUB_COMPLETER,
) -> DataFrame:
    """Run a model on an arbitrary sample of calls, materialized first so that only those rows are sent."""
    calls = read_input(spark, data_dir, "call_transcripts").select(
        "call_id", "transcript"
    )
    sample = materialize(calls.limit(num_rows), "trial")
    return completer.complete(
        sample, build_chat_messages("transcript"), CallConfig(model)
    ).select(*calls.columns, "completion.response")


def complete_guarded(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str = "echo",
    completer: Completer = STUB_COMPLETER,
) -> DataFrame:
    """Answer support requests with guardrails enabled. Harmful replies are flagged, replaced and never stored."""
    tickets = read_input(spark, data_dir, "support_tickets")
    config = CallConfig(model, Options(guardrails=True))
    completions = completer.complete(
        tickets, build_chat_messages("request"), config, store=reply_cache_path(out_dir)
    )
    return completions.select("ticket_id", "completion.flagged", "completion.response")


def complete_chat(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str = "brief",
    completer: Completer = STUB_COMPLETER,
) -> DataFrame:
    """Generate the next reply from each conversation's full history. Those with no user message are not sent."""
    turns = read_input(spark, data_dir, "conversations")
    return complete_conversations(
        turns,
        "conv_id",
        completer,
        CallConfig(model),
        out_dir and f"{out_dir}/chat_replies",
    )
