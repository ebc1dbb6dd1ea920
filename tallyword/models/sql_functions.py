"""Expose the models as Spark SQL functions.

Spark invokes a function on batches of rows at every evaluation; identical inputs are deduplicated within a batch. This
suits exploration and cheap models. To run a paid model over a whole table, use the Completer, which persists responses.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyword.functions.python import batch_udf, text_udf
from tallyword.functions.sql_expression import SqlExpression
from tallyword.functions.text import words_sql
from tallyword.functions.word_batch import as_strings
from tallyword.models.chat import Message, Options
from tallyword.models.classification import Label
from tallyword.models.embedding import HASHING_EMBEDDER, Embedder, embedding_udf
from tallyword.models.nearest_example import BatchClassifier, by_shared_words
from tallyword.models.sentiment import lexicon_sentiment
from tallyword.models.summary import summaries_of
from tallyword.models.tokens import tokens_in
from tallyword.models.translation import ENGLISH, GlossaryTranslator, replace_words_sql
from tallyword.operators.completion import (
    STUB_COMPLETER,
    CallConfig,
    Completer,
    CompletionError,
)
from tallyword.sources.task_files import SharedRows

# A SQL expression over `text STRING`, or a batch function that returns one result per text.
TextModel = SqlExpression | Callable[[Sequence[str]], Sequence]
# (texts, source language or '', target language) -> translated texts.
BatchTranslator = Callable[[Sequence[str], str, str], Sequence[str]]


@dataclass(frozen=True)
class SqlModels:
    """The model used by each SQL function. translate_text is registered only if a translator is set.

    `label_sets` are tables of label, text and is_description that classify_text references by name. Each is persisted
    and read once per worker, rather than sent with every row. Any call limit on the completer is divided evenly
    across all cores.
    """

    completer: Completer = STUB_COMPLETER
    embedder: Embedder = HASHING_EMBEDDER
    translator: GlossaryTranslator | BatchTranslator | None = None
    sentiment: TextModel = lexicon_sentiment
    summarizer: TextModel = summaries_of
    classifier: BatchClassifier = by_shared_words
    label_sets: Mapping[str, DataFrame] = field(default_factory=dict)

    def register(self, spark: SparkSession) -> None:
        """Register the following functions in the session. Each returns null for a null argument.

        complete(model, prompt or messages [, options as JSON]), and try_complete(...), which returns null on failure;
        classify_text(text, label set or labels [, task]), each label a name or struct(label, description, examples);
        translate_text(text, source or '', target), sentiment(text), summarize(text), embed_text(text) and
        count_tokens(vocabulary, text).
        """
        label_sets = {
            name: SharedRows.of(
                df.select("label", "text", "is_description").dropna(), "labels"
            )
            for name, df in self.label_sets.items()
        }
        completer = self.completer.shared_by(spark.sparkContext.defaultParallelism)
        functions = {
            "complete": batch_udf(
                partial(_complete, completer, True), "string", varying=1
            ),
            "try_complete": batch_udf(
                partial(_complete, completer, False), "string", varying=1
            ),
            "classify_text": batch_udf(
                partial(_classify, self.classifier, label_sets), "string"
            ),
            "sentiment": _make_text_udf(self.sentiment, "double"),
            "summarize": _make_text_udf(self.summarizer, "string"),
            "embed_text": embedding_udf(self.embedder),
            "count_tokens": batch_udf(tokens_in, "bigint", varying=1),
        }
        if isinstance(self.translator, GlossaryTranslator):
            functions |= _glossary_functions(self.translator)
        elif self.translator:
            functions["translate_text"] = batch_udf(self.translator, "string")
        for name, function in functions.items():
            if isinstance(function, SqlExpression):
                function.register(spark, name)
            else:
                spark.udf.register(name, function)


def _make_text_udf(model: TextModel, return_type: str) -> Callable:
    if isinstance(model, SqlExpression):
        return model
    return text_udf(lambda texts: pa.array(model(as_strings(texts))), return_type)


def _complete(
    completer: Completer,
    strict: bool,
    prompts: list[str | list[Message]],
    model: str,
    options: str = "{}",
) -> list[str | None]:
    try:
        call_config = CallConfig(model, Options.of(json.loads(options)))
    except (ValueError, TypeError):
        if strict:
            raise
        return [None] * len(prompts)
    chats = [
        [Message(role="user", content=prompt)] if isinstance(prompt, str) else prompt
        for prompt in prompts
    ]
    valid_mask = [
        all(message and None not in message.values() for message in chat)
        for chat in chats
    ]
    results = completer.ask(
        call_config, [chat for chat, is_valid in zip(chats, valid_mask) if is_valid]
    )
    if strict and (
        first_error := next((result.error for result in results if result.error), None)
    ):
        raise CompletionError(first_error)
    responses = (result.response for result in results)
    return [next(responses) if is_valid else None for is_valid in valid_mask]


def _classify(
    classifier: BatchClassifier,
    label_sets: Mapping[str, SharedRows],
    texts: list[str],
    labels: str | list,
    task: str | None = None,
) -> Sequence:
    def to_label(raw_label: str | dict | None) -> Label:
        if not isinstance(raw_label, dict):
            return Label(raw_label)
        examples = tuple(
            example
            for example in raw_label.get("examples") or ()
            if example is not None
        )
        return Label(raw_label["label"], raw_label.get("description") or "", examples)

    if not isinstance(labels, str):
        resolved_labels = [
            label for label in map(to_label, labels) if label.name is not None
        ]
    elif labels in label_sets:
        resolved_labels = _parse_labels(label_sets[labels])
    else:
        raise ValueError(
            f"unknown label set {labels!r}; choose from {sorted(label_sets)}"
        )
    return (
        classifier(texts, resolved_labels, task)
        if resolved_labels
        else [None] * len(texts)
    )


@lru_cache(4)
def _parse_labels(entries: SharedRows) -> list[Label]:
    """Return labels sorted by name. A label keeps the description that sorts first; any others become examples."""
    rows = (row for block in entries.blocks(1 << 14) for row in block.to_pylist())
    sorted_rows = sorted(
        (row["label"], not row["is_description"], row["text"]) for row in rows
    )
    labels = []
    for name, label_rows in groupby(sorted_rows, itemgetter(0)):
        _, example_flags, texts = zip(*label_rows)
        labels.append(
            Label(name, "", texts)
            if example_flags[0]
            else Label(name, texts[0], texts[1:])
        )
    return labels


def _glossary_functions(translator: GlossaryTranslator) -> dict[str, Callable]:
    """Build the translation functions. A UDF cannot join, so each batch looks up its words in the stored glossary."""
    entries = SharedRows.of(
        translator.directions().sortWithinPartitions("word"), "glossary"
    )
    lookup_sql = f"glossary_entries(array_join(array_distinct({words_sql('text')}), ' '), source, target)"
    return {
        "glossary_entries": batch_udf(
            partial(_lookup_glossary_entries, entries), "map<string, string>"
        ),
        "replace_words": SqlExpression(
            "text STRING, own MAP<STRING, STRING>", replace_words_sql("text", "own")
        ),
        "translate_text": SqlExpression(
            "text STRING, source STRING, target STRING",
            f"replace_words(text, {lookup_sql}).text",
        ),
    }


def _lookup_glossary_entries(
    entries: SharedRows, word_lists: list[str], source: str, target: str
) -> list[list[tuple[str, str]]]:
    if ENGLISH not in (source, target):
        raise ValueError(
            "in SQL, a glossary translates from or into 'en'; nest two calls to go through English"
        )
    words_per_text = [words.split(" ") for words in word_lists]
    replacements = {
        entry["word"]: entry["replacement"]
        for entry in entries.matching("word", set().union(*words_per_text))
        if (entry["source"], entry["target"]) == (source, target)
    }
    return [
        [(word, replacements[word]) for word in words if word in replacements]
        for words in words_per_text
    ]
