"""Tests for call analysis with models exposed as SQL functions. The second test uses synthetic calls and stubs."""

import pytest
import regex

from tallyword.models.chat import ChatModel
from tallyword.models.sql_functions import SqlModels
from tallyword.operators.completion import Completer
from tallyword.plans.statements import load_statement
from tallyword.plans.support.call_analysis import call_analysis_sql
from tallyword.plans.support.translation import INTENT_TASK, read_intent_examples
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted,
    run_sql,
    write_inputs,
)


def tokenize(text):
    return [word.lower() for word in regex.findall(r"\p{L}+", text)]


def test_model_columns_match_reference_implementations(spark, any_data):
    actual = call_analysis_sql(spark.newSession(), any_data).toArrow()
    expected_sql = f"""
        WITH english AS ({load_statement("translate_transcripts")}),
            documents AS (SELECT call_id AS doc_id, en_transcript AS text FROM english),
            replies AS (
                WITH call_transcripts AS (SELECT call_id, en_transcript AS transcript FROM english)
                FROM ({load_statement("attempted_completions")}) WHERE model = 'stand-in'
            )
        SELECT call_id, en_transcript, summary, response AS reply
        FROM english JOIN replies USING (call_id) JOIN ({load_statement("summarize_documents")}) ON doc_id = call_id"""
    assert_same_rows(actual, run_sql(expected_sql, any_data))

    examples = collect_sorted(
        read_intent_examples(spark, any_data).dropna(subset=["text"]), "label", "text"
    )
    for call in actual.to_pylist():
        if call["en_transcript"] is None:
            assert call["sentiment"] is None and call["intent"] is None
            continue
        tokens = tokenize(call["en_transcript"])
        positive_count = sum(map(tokens.count, ["happy", "great", "friendly"]))
        negative_count = sum(map(tokens.count, ["angry", "terrible", "disappointed"]))
        scores = [
            len({*tokens} & {*tokenize(text)}) / max(1, len({*tokens, *tokenize(text)}))
            for _, text in examples
        ]
        assert call["sentiment"] == (positive_count - negative_count) / max(
            1, positive_count + negative_count
        )
        assert call["intent"] == examples[scores.index(max(scores))][0]


def test_models_are_pluggable_and_receive_full_batches(spark, tmp_path):
    class BatchSizeModel(ChatModel):
        def reply(self, messages, options):
            raise NotImplementedError

        def reply_to_all(self, chats, options):
            reply = f"{len(chats)} {options.max_tokens}"
            return [
                ValueError() if "B" in chat[0]["content"] else reply for chat in chats
            ]

    models = SqlModels(
        completer=Completer({"ours": BatchSizeModel()}),
        translator=lambda texts, source, target: [
            f"{text.upper()} in {target}" for text in texts
        ],
        sentiment=lambda texts: [len(texts) / 10] * len(texts),
        summarizer=lambda texts: [text[0] for text in texts],
        classifier=lambda texts, labels, task: [
            f"{labels[0].description} {labels[0].examples} {task}"
        ]
        * len(texts),
    )
    calls = [
        {"call_id": call_id, "transcript": text}
        for call_id, text in enumerate(["a", "b", "a", None])
    ]
    entries = {"example": "e.g.", "description": "so"}
    intents = [
        (kind, "intent_example", text, "Refund", kind) for kind, text in entries.items()
    ]
    data_dir = write_inputs(tmp_path, call_transcripts=calls, lookups=intents)
    intent = f"so ('e.g.',) {INTENT_TASK}"
    session = spark.newSession()
    call_analysis_sql(session, data_dir)
    assert collect_sorted(call_analysis_sql(session, data_dir, models, "ours")) == [
        (0, "A in en", "A", 0.2, intent, "2 10"),
        (1, "B in en", "B", 0.2, intent, None),
        (2, "A in en", "A", 0.2, intent, "2 10"),
        (3, None, None, None, None, None),
    ]


def test_classifier_resolves_label_set_by_name_without_join(spark, tiny_data):
    session = spark.newSession()
    assert "lookups" not in get_executed_plan(call_analysis_sql(session, tiny_data))
    with pytest.raises(Exception, match="unknown label set 'moods'"):
        session.sql("SELECT classify_text('fine', 'moods')").collect()
