"""Tests for rate limiting, retries and mid-job failure recovery, using synthetic prompts and provider errors."""

import os
import time
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pytest

from tallyword.models.chat import (
    ChatModel,
    Message,
    PromptRejectedError,
    ThrottledError,
)
from tallyword.operators.completion import (
    CallConfig,
    Completer,
    CompletionError,
    build_chat_messages,
)
from tallyword.plans.support.completions import throttled_completion_run
from tallyword.sources.reply_log import ReplyLog
from tallyword.sources.table import Table
from tests.helpers import (
    assert_matches_statement,
    make_df,
    count_spark_jobs,
    collect_sorted,
)


@pytest.fixture
def provider(tmp_path):
    """Return a fake chat model class that records each call's timestamp, prompt and attempt in a file name."""
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    class FakeProvider(ChatModel):
        def __init__(self, behaviour=lambda prompt, attempt: None):
            self.behaviour = behaviour

        def reply(self, messages, options):
            prompt = messages[-1]["content"]
            (
                calls_dir / f"{time.time()} {prompt} {options.attempt} {uuid4().hex}"
            ).touch()
            if error := self.behaviour(prompt, options.attempt):
                raise error
            return prompt.upper()

        @staticmethod
        def calls():
            records = (file.name.split() for file in calls_dir.iterdir())
            return sorted(
                (float(timestamp), prompt, int(attempt))
                for timestamp, prompt, attempt, _ in records
            )

    return FakeProvider


def complete(spark, completer, prompts, **settings):
    df = make_df(spark, "prompt string", [(prompt,) for prompt in prompts])
    return completer.complete(
        df, build_chat_messages("prompt"), CallConfig("m"), **settings
    ).select("prompt", "completion.*")


def test_request_states_after_two_runs_match_sql_statement(spark, any_data, tmp_path):
    states_df = throttled_completion_run(spark, any_data, str(tmp_path))
    assert_matches_statement(states_df, "throttled_completion_run", any_data)
    stored_df = Table(spark, f"{tmp_path}/request_states").read()
    assert set(collect_sorted(stored_df, "status", "error")) == {
        ("answered", None),
        ("pending", "busy: Throttled('too many requests')"),
        ("rejected", "busy: Rejected('the message has no words')"),
    }


def test_rate_limit_applies_across_tasks_and_retries(spark, provider):
    model = provider(
        lambda prompt, attempt: prompt.endswith("0")
        and attempt < 3
        and ThrottledError()
    )
    completer = Completer(
        {"m": model}, concurrency=4, calls_per_second=120, first_wait=0.01
    )
    assert (
        complete(spark, completer, map(str, range(250)))
        .filter("response = prompt")
        .count()
        == 250
    )
    times = np.array([timestamp for timestamp, _, _ in provider.calls()])
    assert (
        len(times) == 300
        and (np.searchsorted(times, times + 1) - np.arange(len(times))).max() <= 120
    )


def test_backoff_increases_and_respects_retry_after(provider, monkeypatch):
    delays = []
    monkeypatch.setattr(time, "sleep", delays.append)
    model = provider(
        lambda prompt, attempt: ThrottledError(retry_after=500 * (attempt == 5))
    )
    [result] = Completer({"m": model}, max_attempts=6).ask(
        CallConfig("m"), [[Message(role="user", content="a")]]
    )
    assert (result.status, result.attempts, len(delays)) == ("throttled", 6, 5)
    assert (
        delays[0] >= 1
        and all(previous < current for previous, current in pairwise(delays))
        and delays[-1] >= 500
    )


def test_throttled_batch_is_retried_without_individual_requests(provider):
    class BatchProvider(provider):
        def reply_to_all(self, chats, options):
            if options.attempt == 1:
                raise ThrottledError
            return ["together"] * len(chats)

    results = Completer({"m": BatchProvider()}, first_wait=0).ask(
        CallConfig("m"), [[Message(role="user", content="a")]] * 3
    )
    assert [(result.response, result.attempts) for result in results] == [
        ("together", 2)
    ] * 3 and not provider.calls()


def test_rerun_continues_attempt_count_and_skips_rejected_prompts(
    spark, provider, tmp_path
):
    errors = {"never": PromptRejectedError("no"), "late": ThrottledError("busy")}
    model = provider(lambda prompt, attempt: attempt < 3 and errors.get(prompt))
    completer = Completer({"m": model}, max_attempts=2, first_wait=0)
    prompts = ["fine", "late", "never"]
    with pytest.raises(CompletionError):
        complete(spark, completer, prompts, store=f"{tmp_path}/log")
    states_df = complete(
        spark, completer, prompts, store=f"{tmp_path}/log", strict=False
    )
    expected = [
        ("fine", "answered", 1, 1),
        ("late", "answered", 3, 2),
        ("never", "rejected", 1, 1),
    ]
    assert (
        collect_sorted(states_df, "prompt", "status", "attempts", "run") == expected
        and len(provider.calls()) == 5
    )


def test_worker_crash_loses_only_uncommitted_calls(spark, provider, tmp_path):
    prompts = [f"p{i}" for i in range(40)]
    log_path = f"{tmp_path}/log"
    crashing_model = provider(
        lambda prompt, attempt: len(provider.calls()) == 23 and os._exit(1)
    )
    with pytest.raises(Exception, match="Python worker"):
        complete(
            spark,
            Completer({"m": crashing_model}, concurrency=1, calls_per_commit=5),
            prompts,
            store=log_path,
        )
    assert ReplyLog(spark, log_path).read().count() == 20
    resumed_df = complete(spark, Completer({"m": provider()}), prompts, store=log_path)
    assert (
        resumed_df.filter("response = upper(prompt)").count() == 40
        and len(provider.calls()) == 43
    )


def test_spark_job_count_does_not_scale_with_prompt_count(spark, provider, tmp_path):
    def count_jobs(num_prompts):
        completer = Completer({"m": provider()}, calls_per_commit=5)
        log_path = f"{tmp_path}/log-{num_prompts}"
        return count_spark_jobs(
            spark,
            lambda: complete(
                spark, completer, map(str, range(num_prompts)), store=log_path
            ),
        )

    assert count_jobs(400) <= count_jobs(4) + 1
