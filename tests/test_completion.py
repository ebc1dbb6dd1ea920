"""Tests for running chat completions over DataFrames, using synthetic prompts and chat turns."""

from uuid import uuid4

import pytest

from tallyword.models.chat import Options
from tallyword.operators.completion import (
    CallConfig,
    Completer,
    CompletionError,
    build_chat_messages,
)
from tallyword.operators.conversations import complete_conversations
from tallyword.plans.support import completions, tickets
from tallyword.sources.reply_log import ReplyLog
from tallyword.sources.table import Table
from tests.helpers import assert_count_near, make_df, collect_sorted, write_inputs


def ask(spark, model, prompts, options=Options(), calls_per_commit=100, **settings):
    df = make_df(spark, "id int, prompt string", list(enumerate(prompts)))
    completer = Completer({"m": model}, calls_per_commit=calls_per_commit)
    result_df = completer.complete(
        df, build_chat_messages("prompt"), CallConfig("m", options), **settings
    )
    return [row.completion for row in result_df.orderBy("id").collect()]


def test_deduplicates_prompts_and_skips_nulls(spark, recorder):
    results = ask(spark, recorder(), ["a", "", None, "a", "b"])
    assert [completion.response for completion in results] == ["A", "", None, "A", "B"]
    assert recorder.prompts() == ["", "a", "b"]


@pytest.mark.parametrize("step", [100, 2])
def test_failure_aborts_job_and_rerun_sends_only_uncached_prompts(
    spark, recorder, tmp_path, step
):
    prompts = list("abcdefgh")
    settings = {"store": str(tmp_path / "replies"), "calls_per_commit": step}
    with pytest.raises(CompletionError, match="no answer"):
        ask(spark, recorder(fails_on="d"), prompts, **settings)
    assert [
        completion.response
        for completion in ask(spark, recorder(), prompts, **settings)
    ] == list("ABCDEFGH")
    assert recorder.prompts() == list("abcddefgh")


def test_cache_key_includes_options(spark, recorder, tmp_path):
    for options in (Options(max_tokens=1), Options(top_p=0.5), Options(max_tokens=1)):
        ask(spark, recorder(), ["a"], options, store=str(tmp_path / "replies"))
    assert {(call["max_tokens"], call["top_p"]) for call in recorder.calls()} == {
        (1, None),
        (None, 0.5),
    }
    assert recorder.prompts() == ["a", "a"]


def test_sampling_disables_prompt_deduplication(spark, recorder):
    model = recorder(answer=lambda prompt: uuid4().hex)
    assert (
        len(set(ask(spark, model, ["a"] * 3, Options(temperature=0.5), row_key=["id"])))
        == 3
    )
    assert (
        len(set(ask(spark, model, ["a"] * 3, Options(temperature=0), row_key=["id"])))
        == 1
    )
    with pytest.raises(ValueError, match="row_key"):
        ask(spark, model, ["a"], Options(temperature=0.5))


def test_batch_failure_is_isolated_to_the_failing_row(spark, recorder):
    class FailFastBatchModel(recorder):
        def reply_to_all(self, chats, options):
            return [self.reply(messages, options) for messages in chats]

    results = ask(
        spark, FailFastBatchModel(fails_on="b"), ["a", "b", "c", None], strict=False
    )
    assert [(c.response, bool(c.error)) for c in results] == [
        ("A", False),
        (None, True),
        ("C", False),
        (None, False),
    ]


def test_reply_text_blocked_by_guardrails_is_not_persisted(spark, recorder, tmp_path):
    store = str(tmp_path / "replies")
    results = ask(
        spark,
        recorder(),
        ["how to spy?", "a hacksaw"],
        Options(guardrails=True),
        store=store,
    )
    assert [(c.flagged, c.response) for c in results] == [
        (True, "Reply withheld."),
        (False, "A HACKSAW"),
    ]
    assert (
        "SPY" not in str(ReplyLog(spark, store).read().collect())
        and ReplyLog(spark, store).read().count() == 2
    )


@pytest.mark.parametrize(
    "options",
    [
        {"temperature": 1.5},
        {"top_p": -0.1},
        {"max_tokens": 0},
        {"max_tokens": 1.5},
        {"heat": 1},
        {"top_p": "1"},
    ],
)
def test_invalid_options_raise_before_any_model_call(
    spark, tiny_data, recorder, options
):
    with pytest.raises(ValueError, match=next(iter(options))):
        settings = {"fine": {}, "bad": options}
        completions.complete_options(
            spark, tiny_data, None, "m", settings, Completer({"m": recorder()})
        )
    assert not recorder.calls()


def test_unknown_model_raises_in_strict_mode(spark, tiny_data):
    with pytest.raises(CompletionError, match="unknown model 'nope'"):
        completions.flag_followups(spark, tiny_data, model="nope")


def run_conversations(spark, model, turns, store=None, **settings):
    df = make_df(spark, "id int, turn int, role string, text string", turns)
    return collect_sorted(
        complete_conversations(
            df, "id", Completer({"m": model}, **settings), CallConfig("m"), store
        )
    )


def test_chat_history_is_ordered_and_excludes_invalid_turns(spark, recorder):
    turns = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "assistant", "z"),
        (1, 2, "user", "b"),
    ]
    turns += [
        (1, 0, "system", "first"),
        (1, 1, "User", "odd role"),
        (2, 0, "user", None),
        (3, 0, "system", "alone"),
    ]
    expected = [
        (1, 5, "system,assistant,user,user,user", "LAST"),
        (2, 0, "", None),
        (3, 1, "system", None),
    ]
    assert run_conversations(spark, recorder(), turns) == expected
    [call] = recorder.calls()
    assert [message["content"] for message in call["messages"]] == [
        "first",
        "z",
        "b",
        "b",
        "last",
    ]


def test_chat_history_spanning_multiple_batches_is_sent_in_one_call(spark, recorder):
    turns = [
        (1, 0, "user", "short"),
        *((2, turn, "user", str(turn)) for turn in range(35_000)),
    ]
    assert [
        (count, reply)
        for _, count, _, reply in run_conversations(spark, recorder(), turns)
    ] == [
        (1, "SHORT"),
        (35_000, "34999"),
    ]
    assert sorted(len(call["messages"]) for call in recorder.calls()) == [1, 35_000]


def test_rerun_sends_only_conversations_with_new_turns(spark, recorder, tmp_path):
    turns = [(1, 0, "user", "a"), (2, 0, "user", "b"), (3, 0, "user", "c")]
    store = str(tmp_path / "replies")
    run_conversations(spark, recorder(), turns, store, calls_per_commit=2)
    replies = [
        reply
        for *_, reply in run_conversations(
            spark, recorder(), [*turns, (2, 1, "user", "more")], store
        )
    ]
    assert replies == ["A", "MORE", "C"] and recorder.prompts() == [
        "a",
        "b",
        "c",
        "more",
    ]


def test_identical_call_configs_share_replies(spark, recorder):
    df = make_df(spark, "prompt string", [("a",)])
    configs = {"first": CallConfig("m"), "second": CallConfig("m")}
    result_df = Completer({"m": recorder()}).complete_each(
        df, build_chat_messages("prompt"), configs, "name"
    )
    assert collect_sorted(result_df, "name", "completion.response") == [
        ("first", "A"),
        ("second", "A"),
    ]
    assert recorder.prompts() == ["a"]


def test_followup_flags_are_parsed_from_single_word_replies(spark, recorder, tmp_path):
    replies = [" yes\n", "No", "Yes, call them", None]
    data_dir = write_inputs(
        tmp_path,
        call_transcripts=[
            {"call_id": n, "transcript": r} for n, r in enumerate(replies)
        ],
    )
    flags_df = completions.flag_followups(
        spark, data_dir, model="m", completer=Completer({"m": recorder(answer=str)})
    )
    assert [flag for _, _, flag in collect_sorted(flags_df)] == [
        True,
        False,
        None,
        None,
    ]
    for call in recorder.calls():
        assert [message["role"] for message in call["messages"]] == [
            "system",
            "user",
        ] and call["max_tokens"] == 1


def test_non_json_replies_preserve_row_and_raw_text(spark, recorder, tmp_path):
    replies = ['{"product_name": "Tent", "defect": 3}', "Sure! Here is the JSON:"]
    data_dir = write_inputs(
        tmp_path,
        call_transcripts=[
            {"call_id": n, "transcript": r} for n, r in enumerate(replies)
        ],
    )
    df = completions.structured_summary(
        spark, data_dir, model="m", completer=Completer({"m": recorder(answer=str)})
    )
    assert collect_sorted(df) == [
        (0, replies[0], "Tent", None, None),
        (1, replies[1], None, None, None),
    ]


def test_model_trial_sends_only_the_rows_it_returns(spark, small_data, recorder):
    rows = completions.run_model_trial(
        spark, small_data, model="m", completer=Completer({"m": recorder()})
    ).collect()
    assert len({row.call_id for row in rows}) == 10
    assert recorder.prompts() == sorted({row.transcript for row in rows} - {None})
    assert all(
        row.response == (row.transcript and row.transcript.upper()) for row in rows
    )


def test_rebuilding_training_set_reuses_cached_teacher_responses(
    spark, tiny_data, recorder, tmp_path
):
    out_dir = str(tmp_path / "out")
    teacher = Completer({"m": recorder(answer=lambda prompt: prompt[-170:])})
    first_run = collect_sorted(
        tickets.finetune_dataset(spark, tiny_data, out_dir, "m", completer=teacher)
    )
    call_count = len(recorder.calls())
    row_count = Table(spark, f"{out_dir}/responses").read().count()
    assert (
        collect_sorted(
            tickets.finetune_dataset(
                spark, tiny_data, out_dir, "m", completer=teacher, append=True
            )
        )
        == first_run
    )
    assert (
        len(recorder.calls()) == call_count
        and Table(spark, f"{out_dir}/responses").read().count() == 2 * row_count
    )
    assert [row[:3] for row in first_run] == collect_sorted(
        Table(spark, f"{out_dir}/pairs").read()
    )
    assert_count_near(sum(row[3] == "train" for row in first_run), len(first_run), 0.8)


def test_channel_limits_count_spaces_and_require_exact_channel_name(spark):
    cases = [
        ("Text Message", 25),
        ("Text Message", 26),
        ("Email", 30),
        ("Email", 31),
        ("Text message", 1),
        (None, 1),
    ]
    df = make_df(
        spark,
        "contact_preference string, response string",
        [(channel, " " * n) for channel, n in cases],
    )
    results = [fits for (fits,) in df.select(tickets.fits_channel()).collect()]
    assert results == [True, False, False, True, False, False]
