"""Batch LLM inference over Spark DataFrames.

Model calls are slow and billed, and Spark may evaluate a UDF more than once, so the calls run as a separate job:
requests are deduplicated, those without a cached reply are sent, and the replies are persisted and joined back to
the input. Delivery is at-least-once, since a retried task repeats any calls it has not committed.
"""

import json
import random
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    first,
    isnotnull,
    lit,
    octet_length,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from tallyword.functions.columns import ColumnOrName, as_column, nested_literal
from tallyword.functions.word_batch import as_strings
from tallyword.models.chat import (
    ChatModel,
    Message,
    Options,
    PromptRejectedError,
    ThrottledError,
)
from tallyword.models.guard import Guard, word_guard
from tallyword.models.stand_ins import STUB_MODELS
from tallyword.operators.joins import join_lookup
from tallyword.operators.partitioning import spread
from tallyword.operators.rate_limit import TokenBucket, rate_limited_task_count
from tallyword.session import ship_package
from tallyword.sources.reply_log import (
    ANSWERED,
    FAILED,
    OUTCOME_COLUMNS,
    REJECTED,
    THROTTLED,
    ReplyLog,
)
from tallyword.sources.workspace import materialize

_OUTCOME_TYPES = {
    "response": "string",
    "error": "string",
    "flagged": "bool",
    "status": "string",
    "attempts": "int32",
}
# Number of batches a task sends before retrying throttled prompts.
_BATCHES_PER_RETRY = 8


class CompletionError(RuntimeError):
    """Raised when a model is unknown or a model call fails."""


@dataclass(frozen=True)
class CallConfig:
    """Model name and options for a completion call."""

    model: str
    options: Options = Options()

    @property
    def signature(self) -> str:
        """The config serialized as JSON. Cached replies are reused only when signatures match."""
        return json.dumps(
            {"model": self.model, "options": self.options.settings}, sort_keys=True
        )


class CompletionOutcome(NamedTuple):
    """Result of the latest attempt for a prompt, with the total number of `attempts`."""

    status: str
    attempts: int
    response: str | None = None
    error: str | None = None
    flagged: bool = False
    retry_after: float = 0


def build_chat_messages(user: ColumnOrName, system: str | None = None) -> Column:
    """Build a message array from an optional system message and the user prompt. Null if the prompt is null."""
    user = as_column(user)
    turns = [("system", lit(system)), ("user", user)] if system else [("user", user)]
    messages = [
        struct(lit(role).alias("role"), content.alias("content"))
        for role, content in turns
    ]
    return when(user.isNotNull(), array(*messages))


@dataclass(frozen=True)
class Completer:
    """Runs completions against named models, with batching, rate limiting and retries.

    Chats are sent in batches of up to `batch_size`, from at most `concurrency` tasks. When a call enables guardrails,
    any reply flagged by `guard` is replaced with `refusal` before it leaves the worker.

    `calls_per_second` is a global rate limit, split evenly across tasks. A throttled chat is attempted up to
    `max_attempts` times per run, with exponential backoff from `first_wait` up to `longest_wait` seconds. Jitter is
    added so that tasks do not retry at the same time.

    When a reply log is used, each task commits after `calls_per_commit` calls or `seconds_per_commit` seconds,
    whichever comes first. This bounds the work lost if the task is interrupted.
    """

    models: Mapping[str, ChatModel] = field(default_factory=STUB_MODELS.copy)
    guard: Guard = word_guard
    refusal: str = "Reply withheld."
    batch_size: int = 256
    concurrency: int | None = None
    calls_per_second: float | None = None
    max_attempts: int = 4
    first_wait: float = 1
    longest_wait: float = 120
    calls_per_commit: int = ReplyLog.calls_per_commit
    seconds_per_commit: float = ReplyLog.seconds_per_commit

    def __post_init__(self):
        if self.max_attempts < 1 or not (
            self.calls_per_second is None or self.calls_per_second > 0
        ):
            raise ValueError("max_attempts and calls_per_second must be positive")

    def complete(
        self, rows: DataFrame, messages: Column, call: CallConfig, **settings
    ) -> DataFrame:
        """Add a `completion` column for a single call config. See `complete_each`."""
        return self.complete_each(
            rows, messages, {call.model: call}, "_label", **settings
        ).drop("_label")

    def complete_each(
        self,
        rows: DataFrame,
        messages: Column,
        calls: Mapping[str, CallConfig],
        label: str,
        store: str | None = None,
        row_key: Sequence[str] = (),
        strict: bool = True,
    ) -> DataFrame:
        """Return one row per input row and call, with the call's key in `label` and the result in `completion`.

        `completion` is a struct of response, error, flagged, status, attempts and the run of the latest attempt.
        Rows with null `messages` are not sent. `rows` is evaluated twice, so it must be deterministic.

        store: reply log directory. Reuse it across runs to avoid paying again for cached replies.
        row_key: columns that uniquely identify a row, so identical prompts get separate calls at a temperature above 0.
        strict: raise CompletionError on failure, after persisting the successful replies. Otherwise a failed
            row gets an error and is retried on the next run, unless it was rejected.
        """
        if strict:
            self.check(calls.values())
        if not row_key and any(call.options.samples for call in calls.values()):
            raise ValueError("a temperature above 0 needs a row_key")
        prompts_df = _with_prompts(rows, messages, calls, row_key)
        distinct_prompts_df = (
            prompts_df.filter(col("_messages").isNotNull())
            .groupBy("_prompt", "_samples")
            .agg(first("_messages").alias("_messages"), F.count("*").alias("count"))
        )
        routes = {call.signature: call for call in calls.values()}
        outcomes_df = materialize(
            self._send(
                _with_requests(distinct_prompts_df, routes, "_call"), routes, store
            ),
            "replies",
        )
        if strict:
            raise_on_failure(outcomes_df)

        lookup_df = outcomes_df.select(
            "_request", struct(*_OUTCOME_TYPES, "run").alias("completion")
        )
        unsent_default = nested_literal(
            {"flagged": False, "attempts": 0},
            lookup_df.schema["completion"].dataType.simpleString(),
        )
        requests_df = _with_requests(prompts_df.drop("_messages"), calls, label)
        joined_df = join_lookup(
            requests_df, lookup_df, "_request", "left", rows_per_key=outcomes_df
        )
        return joined_df.drop("_request").withColumn(
            "completion", coalesce("completion", unsent_default)
        )

    def check(self, calls: Iterable[CallConfig]) -> None:
        """Raise CompletionError if a call names an unknown model."""
        for call in calls:
            if call.model not in self.models:
                raise CompletionError(
                    f"unknown model {call.model!r}; choose from {sorted(self.models)}"
                )

    def for_calls(self, calls: Iterable[CallConfig]) -> "Completer":
        """Return a copy with only the models used by `calls`, for serialization to the executors."""
        required = {call.model for call in calls}
        return replace(
            self,
            models={
                name: model for name, model in self.models.items() if name in required
            },
        )

    def shared_by(self, num_tasks: int) -> "Completer":
        """Return a copy with the rate limit divided among `num_tasks` concurrent tasks."""
        return replace(
            self,
            calls_per_second=self.calls_per_second
            and self.calls_per_second / num_tasks,
        )

    def lanes(self, spark: SparkSession) -> int | None:
        """Return the number of tasks to use for model calls, or None if unconstrained."""
        if self.calls_per_second:
            return rate_limited_task_count(
                self.calls_per_second,
                self.concurrency or spark.sparkContext.defaultParallelism,
            )
        return self.concurrency

    def log_at(
        self, spark: SparkSession, store: str, schema: str = OUTCOME_COLUMNS
    ) -> ReplyLog:
        """Return the reply log at `store`, using this completer's commit thresholds."""
        return ReplyLog(
            spark, store, schema, self.calls_per_commit, self.seconds_per_commit
        )

    def ask(
        self,
        call: CallConfig,
        chats: Sequence[Sequence[Message]],
        attempts: Sequence[int] = (),
    ) -> list[CompletionOutcome]:
        """Send chats synchronously, retrying those that are throttled.

        `attempts` holds each chat's prior attempt count. Failures are returned as outcomes rather than raised.
        """
        outcomes = [
            CompletionOutcome(THROTTLED, count)
            for count in attempts or [0] * len(chats)
        ]
        for retry in range(self.max_attempts):
            pending = sorted(
                (prev.attempts + 1, i)
                for i, prev in enumerate(outcomes)
                if prev.status == THROTTLED
            )
            if pending and retry:
                time.sleep(
                    max(self._wait_after(outcomes[i]) for _, i in pending)
                    * random.uniform(1, 1.5)
                )
            for attempt, group in groupby(pending, lambda entry: entry[0]):
                while indices := [i for _, i in islice(group, self._chats_at_once)]:
                    for i, outcome in zip(
                        indices,
                        self._ask_at_once(call, [chats[i] for i in indices], attempt),
                    ):
                        outcomes[i] = outcome
        return outcomes

    @cached_property
    def _bucket(self) -> TokenBucket | None:
        return self.calls_per_second and TokenBucket(self.calls_per_second)

    @property
    def _chats_at_once(self) -> int:
        return (
            min(self.batch_size, self._bucket.capacity)
            if self._bucket
            else self.batch_size
        )

    def _wait_after(self, outcome: CompletionOutcome) -> float:
        return max(
            outcome.retry_after,
            min(
                self.longest_wait, self.first_wait * 2 ** min(outcome.attempts - 1, 64)
            ),
        )

    def _send(
        self,
        requests_df: DataFrame,
        routes: Mapping[str, CallConfig],
        store: str | None,
    ) -> DataFrame:
        """Send pending requests and return every request's outcome and input row count."""
        spark = requests_df.sparkSession
        ship_package(spark)
        num_tasks = self.lanes(spark)
        send_batches = partial(
            self.for_calls(routes.values()).shared_by(num_tasks or 1)._ask_batches,
            routes,
        )

        def repartition_requests(pending_df: DataFrame) -> DataFrame:
            return (
                pending_df.repartition(num_tasks, "_request")
                if num_tasks
                else pending_df
            )

        if not store:
            schema = f"_request binary, count bigint, {OUTCOME_COLUMNS}"
            return (
                repartition_requests(requests_df.withColumn("attempts", lit(0)))
                .mapInArrow(send_batches, schema)
                .withColumn("run", lit(1))
            )
        reply_log = self.log_at(spark, store)
        requests_df = materialize(requests_df, "requests")
        reply_log.record(
            repartition_requests(reply_log.unfinished(spread(requests_df))),
            send_batches,
        )
        return requests_df.select("_request", "count").join(
            reply_log.latest(), "_request"
        )

    def _ask_batches(
        self, routes: Mapping[str, CallConfig], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunk_size = min(
            self.calls_per_commit, _BATCHES_PER_RETRY * self._chats_at_once
        )
        for batch in batches:
            for signature, call in routes.items():
                requests = batch.filter(pc.equal(batch["_call"], signature))
                for start in range(0, requests.num_rows, chunk_size):
                    chunk = requests.slice(start, chunk_size)
                    outcomes = self.ask(
                        call,
                        _to_message_lists(chunk["_messages"]),
                        chunk["attempts"].to_numpy().tolist(),
                    )
                    yield outcomes_to_batch(
                        outcomes, _request=chunk["_request"], count=chunk["count"]
                    )

    def _ask_at_once(
        self, call: CallConfig, chats: Sequence[Sequence[Message]], attempt: int
    ) -> list[CompletionOutcome]:
        """Send one batch. On a batch-level error other than throttling, resend chats individually to isolate failures."""
        if call.model not in self.models:
            return [
                CompletionOutcome(
                    FAILED, attempt, error=f"unknown model {call.model!r}"
                )
            ] * len(chats)
        model = self.models[call.model]
        options = replace(call.options, attempt=attempt)
        try:
            self._wait_for_turn(len(chats))
            replies = [
                reply
                for _, reply in zip(
                    chats, model.reply_to_all(chats, options), strict=True
                )
            ]
        except ThrottledError as exc:
            replies = [exc] * len(chats)
        except Exception:
            replies = []
            for messages in chats:
                self._wait_for_turn(1)
                replies.append(model.attempt(messages, options))
        return [self._outcome(call, reply, attempt) for reply in replies]

    def _wait_for_turn(self, calls: int) -> None:
        if self._bucket:
            self._bucket.take(calls)

    def _outcome(
        self, call: CallConfig, reply: str | Exception, attempt: int
    ) -> CompletionOutcome:
        if isinstance(reply, ThrottledError):
            return CompletionOutcome(
                THROTTLED,
                attempt,
                error=f"{call.model}: {reply!r}",
                retry_after=reply.retry_after,
            )
        if not isinstance(reply, str):
            status = REJECTED if isinstance(reply, PromptRejectedError) else FAILED
            return CompletionOutcome(status, attempt, error=f"{call.model}: {reply!r}")
        if call.options.guardrails and self.guard(reply):
            return CompletionOutcome(ANSWERED, attempt, self.refusal, flagged=True)
        return CompletionOutcome(ANSWERED, attempt, reply)


STUB_COMPLETER = Completer()


def reply_cache_path(out_dir: str | None) -> str | None:
    """Return the reply cache path under `out_dir`, or None if there is no output directory."""
    return out_dir and f"{out_dir}/replies"


def outcomes_to_batch(
    outcomes: Sequence[CompletionOutcome], **leading: pa.Array
) -> pa.RecordBatch:
    """Build an Arrow record batch of the `leading` columns followed by OUTCOME_COLUMNS."""
    columns = dict(zip(CompletionOutcome._fields, zip(*outcomes)))
    return pa.record_batch(
        leading
        | {
            name: pa.array(columns[name], dtype)
            for name, dtype in _OUTCOME_TYPES.items()
        }
    )


def raise_on_failure(outcomes_df: DataFrame) -> None:
    """Raise CompletionError if any of the persisted outcomes has an error."""
    if (
        failure := outcomes_df.filter(isnotnull("error"))
        .select("error")
        .orderBy("error")
        .first()
    ):
        raise CompletionError(failure.error)


def _with_prompts(
    rows: DataFrame,
    messages: Column,
    calls: Mapping[str, CallConfig],
    row_key: Sequence[str],
) -> DataFrame:
    """Add `_messages` and its hash `_prompt`, emitting each row once per sampling mode (`_samples`) in `calls`.

    For sampling calls, the row key is appended to `_prompt` so identical prompts are not deduplicated across rows.
    """
    serialized = transform(
        "_messages",
        lambda m: concat_ws(" ", m["role"], octet_length(m["content"]), m["content"]),
    )
    key_suffix = (
        when(col("_samples"), to_json(struct(*row_key))).otherwise("")
        if row_key
        else lit("")
    )
    return (
        rows.withColumn("_messages", messages)
        .withColumn("_prompt", sha2(array_join(serialized, "\n"), 256))
        .withColumn(
            "_samples",
            explode(lit(sorted({call.options.samples for call in calls.values()}))),
        )
        .withColumn("_prompt", concat("_prompt", key_suffix))
    )


def _with_requests(
    prompts_df: DataFrame, calls: Mapping[str, CallConfig], label: str
) -> DataFrame:
    """Explode each row by the calls matching its sampling mode, with the call's key in `label`.

    Adds the cache key `_request`, a hash of the prompt key and call signature.
    """

    def build_signature_map(is_sampling: bool) -> Column:
        signatures = {
            name: call.signature
            for name, call in calls.items()
            if call.options.samples == is_sampling
        }
        return nested_literal(signatures, "map<string, string>")

    signature_map = when(col("_samples"), build_signature_map(True)).otherwise(
        build_signature_map(False)
    )
    return (
        prompts_df.select("*", explode(signature_map).alias(label, "_signature"))
        .withColumn("_request", unhex(sha2(concat("_prompt", "_signature"), 256)))
        .drop("_prompt", "_samples", "_signature")
    )


def _to_message_lists(messages: pa.ListArray) -> list[list[Message]]:
    """Convert Arrow messages to Python lists column by column, several times faster than `to_pylist` on nested values."""
    roles, contents = map(as_strings, messages.flatten().flatten())
    turns = (
        Message(role=role, content=content) for role, content in zip(roles, contents)
    )
    return [
        list(islice(turns, length)) for length in messages.value_lengths().to_numpy()
    ]
