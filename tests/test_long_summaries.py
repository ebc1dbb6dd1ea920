"""Tests for hierarchical summarization against a pure Python reference. The books defined here are synthetic."""

from collections import Counter
from fractions import Fraction

import pytest
import regex

from tallyword.operators.completion import Completer, CompletionError
from tallyword.plans.corpus.books import book_summaries
from tallyword.sources.files import staged_files
from tests.helpers import collect_sorted, stage, write_inputs


def select_top_three_sentences(sentences):
    tokenized = [
        [word.lower() for word in regex.findall(r"\p{L}+", sentence)]
        for sentence in sentences
    ]
    word_counts = Counter(word for words in tokenized for word in words)
    scores = [
        Fraction(sum(word_counts[word] for word in words), len(words) or 1)
        for words in tokenized
    ]
    return [
        sentences[i]
        for i in sorted(sorted(range(len(tokenized)), key=lambda i: -scores[i])[:3])
    ]


def reference_summary(text):
    segments = [
        segment.strip(" \t\r\x0b")
        for segment in regex.split(r"[\n\f]|(?<=[.!?]) ", text)
    ]
    text_segments = [segment for segment in segments if regex.search(r"\p{L}", segment)]
    selected = sentences = [
        segment[i : i + 300]
        for segment in text_segments
        for i in range(0, len(segment), 300)
    ]
    chunk_counts = []
    while selected and chunk_counts[-1:] != [1]:
        chunks = [[]]
        for sentence in selected:
            if sum(len(s) + 1 for s in [*chunks[-1], sentence]) > 2_000:
                chunks.append([])
            chunks[-1].append(sentence)
        selected = [
            sentence
            for chunk in chunks
            for sentence in select_top_three_sentences(chunk)
        ]
        chunk_counts.append(len(chunks))
    return len(sentences), len(chunk_counts), sum(chunk_counts), " ".join(selected)


def test_book_summaries_match_reference(spark, any_data):
    files_df = staged_files(spark, any_data, "books/").selectExpr(
        "relative_path", "try_validate_utf8(string(content))"
    )
    expected = [
        (path, *reference_summary(text))
        for path, text in collect_sorted(files_df)
        if text
    ]
    assert (
        collect_sorted(book_summaries(spark, any_data)) == expected
        and max(row[2] for row in expected) > 2
    )


def test_edge_case_summaries_match_reference(spark, tmp_path):
    texts = {
        "books/blank": " \n12.\f?",
        "books/brim": "\n".join(["a" * 199] * 10),
        "books/over": "\n".join(["a" * 199] * 9 + ["a" * 200]),
        "books/unbroken": "x" + " " * 700 + "🙂é\r y.\t" * 3_000,
        "books/wordless": "x" + "1" * 5_000,
    }
    data_dir = write_inputs(
        tmp_path, stage_files=stage({**texts, "books/empty": "", "books/scan": b"\xff"})
    )
    assert collect_sorted(book_summaries(spark, data_dir)) == [
        (path, *reference_summary(text)) for path, text in texts.items()
    ]


def test_respects_context_limit_and_sends_each_sentence_once(spark, tmp_path, recorder):
    sentences = [f"Sentence number {number}." for number in range(300)]
    data_dir = write_inputs(
        tmp_path,
        stage_files=stage(
            dict.fromkeys(["books/a", "books/copy"], " ".join(sentences))
        ),
    )
    completer = Completer(
        {"m": recorder(answer=lambda chunk: f"About {chunk.split()[-1]}\n")}
    )
    for _ in ("first run", "rerun"):
        summaries_df = book_summaries(
            spark, data_dir, f"{tmp_path}/out", 400, "Be brief.", "m", completer
        )
        assert collect_sorted(summaries_df, "summary") == [("About 299.",)] * 2
    assert all(
        sum(len(message["content"]) for message in call["messages"]) <= 400
        for call in recorder.calls()
    )
    lines = [line for prompt in recorder.prompts() for line in prompt.split("\n")]
    assert sorted(line for line in lines if line.startswith("Sentence")) == sorted(
        sentences
    )


def test_raises_when_model_does_not_shorten_text(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, stage_files=stage({"books/a": "On and on. " * 500})
    )
    with pytest.raises(CompletionError, match="no shorter"):
        book_summaries(spark, data_dir, model="echo")
