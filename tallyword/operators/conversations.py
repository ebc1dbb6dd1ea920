"""Generate the next model reply for each conversation in a DataFrame.

A conversation history is a single model input, so one task must process it. Its turns are sorted, which can spill to
disk, and streamed to the worker instead of being collected into one row. Histories are never truncated or rejected
for their length.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from tallyword.functions.draws import KeyedRandom
from tallyword.functions.word_batch import as_strings
from tallyword.models.chat import ROLES, Message
from tallyword.operators.completion import (
    CallConfig,
    Completer,
    CompletionOutcome,
    outcomes_to_batch,
    raise_on_failure,
)
from tallyword.operators.joins import join_lookup
from tallyword.session import ship_package
from tallyword.sources.reply_log import ANSWERED, OUTCOME_COLUMNS
from tallyword.sources.workspace import materialize

_COLUMNS = f"roles string, {OUTCOME_COLUMNS}"
_CHARACTERS_PER_CALL = 16 << 20


def complete_conversations(
    turns: DataFrame,
    key: str,
    completer: Completer,
    call: CallConfig,
    store: str | None = None,
) -> DataFrame:
    """Return one (`key`, message_count, roles, reply) row per conversation from (`key`, turn, role, text) rows.

    Rows with null text or an unknown role are dropped, and null turn numbers sort last. Conversations with no user
    message are not sent and get a null reply. Replies cached in `store` are reused unless the conversation's turns
    have changed. A failed call raises CompletionError after the other replies have been persisted.
    """
    spark = turns.sparkSession
    ship_package(spark)
    completer.check([call])
    is_valid = col("role").isin(*ROLES) & col("text").isNotNull()

    # The hashed columns also determine turn order, so summing the hashes fingerprints the history without a sort.
    turn_hash = when(
        is_valid, KeyedRandom(["turn", "role", "text"]).bits("turn").cast("decimal(28)")
    )
    summaries = turns.groupBy(key).agg(
        count_if(is_valid).alias("message_count"), F.sum(turn_hash).alias("turns")
    )
    request_hash = unhex(sha2(to_json(struct("*", lit(call.signature))), 256)).alias(
        "_request"
    )
    conversations = materialize(
        summaries.select(key, col("message_count").cast("int"), request_hash),
        "conversations",
    )

    reply_log = store and completer.log_at(spark, store, _COLUMNS)
    requests = conversations.select(key, "_request")
    pending = (
        materialize(reply_log.unfinished(requests), "requests")
        if reply_log
        else requests.withColumn("attempts", lit(0))
    )
    num_tasks = completer.lanes(spark)
    pending_turns = join_lookup(turns.filter(is_valid), pending, key)
    partitioned = (
        pending_turns.repartition(num_tasks, key)
        if num_tasks
        else pending_turns.repartition(key)
    )
    sorted_turns = partitioned.sortWithinPartitions(
        key, asc_nulls_last("turn"), "role", "text"
    )
    sorted_turns = sorted_turns.select("_request", "attempts", "role", "text")
    complete_batches = partial(
        _complete_histories, completer.for_calls([call]).shared_by(num_tasks or 1), call
    )
    if reply_log:
        reply_log.record(sorted_turns, complete_batches)
    outcomes = (
        reply_log.latest()
        if reply_log
        else sorted_turns.mapInArrow(complete_batches, f"_request binary, {_COLUMNS}")
    )

    results = materialize(conversations.join(outcomes, "_request", "left"), "replies")
    raise_on_failure(results)
    return results.fillna("", ["roles"]).select(
        key, "message_count", "roles", col("response").alias("reply")
    )


def _complete_histories(
    completer: Completer, call: CallConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    turns = (turn for batch in batches for turn in zip(*map(as_strings, batch.columns)))
    buffer, buffered_chars = {}, 0
    for request, request_turns in groupby(turns, itemgetter(0, 1)):
        buffer[request] = [
            Message(role=role, content=text) for *_, role, text in request_turns
        ]
        buffered_chars += sum(len(message["content"]) for message in buffer[request])
        if (
            len(buffer) >= min(completer.batch_size, completer.calls_per_commit)
            or buffered_chars > _CHARACTERS_PER_CALL
        ):
            yield _complete_history_batch(completer, call, buffer)
            buffer, buffered_chars = {}, 0
    if buffer:
        yield _complete_history_batch(completer, call, buffer)


def _complete_history_batch(
    completer: Completer,
    call: CallConfig,
    histories: dict[tuple[bytes, int], list[Message]],
) -> pa.RecordBatch:
    """Complete a batch of `histories`, keyed by (request hash, prior attempt count)."""
    roles = {
        request: [message["role"] for message in messages]
        for request, messages in histories.items()
    }
    to_send = [request for request in histories if "user" in roles[request]]
    outcomes = dict(
        zip(
            to_send,
            completer.ask(
                call,
                [histories[request] for request in to_send],
                [attempts for _, attempts in to_send],
            ),
        )
    )
    return outcomes_to_batch(
        [
            outcomes.get(request, CompletionOutcome(ANSWERED, 0))
            for request in histories
        ],
        _request=pa.array([request_hash for request_hash, _ in histories]),
        roles=pa.array(map(",".join, roles.values())),
    )
