"""Prompt-based translation, classification, sentiment scoring and summarization with any completion model."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_element_at,
)

from tallyword.functions.columns import nested_literal
from tallyword.functions.python import text_udf
from tallyword.functions.word_batch import as_strings
from tallyword.models.chat import ChatModel, Message, Options
from tallyword.models.classification import Label

# Whitespace and punctuation that models tend to add around a one-word reply.
_EDGE_PUNCTUATION = re.compile(r"""\A[\s"'*.]+|[\s"'*.]+\Z""")


@dataclass(frozen=True)
class PromptedModel:
    """Adapts a chat model into methods that jobs accept as a translator, classifier, sentiment model or summarizer.

    A failed call fails the job; a reply that is not in the requested format yields null. Replies are not cached, so
    persist the result, as `enrich_transcripts` does after each stage.
    """

    model: ChatModel
    options: Options = Options(temperature=0)

    def translate(
        self,
        df: DataFrame,
        text_col: str,
        output_col: str,
        source: str | None,
        target: str,
    ) -> DataFrame:
        """Translate `text_col` into `output_col`. Implements Translator; `words_replaced` is always null."""
        source_clause = f" from '{source}'" if source else ""
        reply = self._ask(
            f"Translate the text{source_clause} into '{target}'. Reply with the translation only.",
            col(text_col),
        )
        return df.withColumn(
            output_col, struct(reply.alias("text"), _null_int_column("words_replaced"))
        )

    def classify(
        self, text: Column, labels: Sequence[Label], task: str | None = None
    ) -> Column:
        """Assign one of `labels` to the text. Implements Classifier; `score` is always null."""
        lines = [
            task or "Classify the text.",
            "Reply with the name of one of these labels only.",
        ]
        for label in labels:
            lines += [
                f"Label: {label.name}",
                label.description,
                *(f"Example: {example}" for example in label.examples),
            ]
        normalized_reply = lower(
            regexp_replace(
                self._ask("\n".join(filter(None, lines)), text),
                _EDGE_PUNCTUATION.pattern,
                "",
            )
        )
        label_lookup = nested_literal(
            {
                _EDGE_PUNCTUATION.sub("", label.name).lower(): label.name
                for label in labels
            },
            "map<string, string>",
        )
        return struct(
            try_element_at(label_lookup, normalized_reply).alias("label"),
            _null_int_column("score"),
        )

    def sentiment(self, text: Column) -> Column:
        """Score the text's sentiment from -1 to 1. Implements SentimentModel."""
        reply = self._ask(
            "Rate the mood of the text from -1, worst, to 1, best. Reply with the number only.",
            text,
        )
        return regexp_extract(
            reply, r"\A\s*([-+]?(?:0?\.\d+|0|1(?:\.0+)?))\s*\z", 1
        ).try_cast("double")

    def summarize(self, text: Column) -> Column:
        """Summarize the text. Implements Summarizer; `sentence_count` is always null."""
        reply = self._ask(
            "Summarize the text in at most three sentences. Reply with the summary only.",
            text,
        )
        return struct(_null_int_column("sentence_count"), reply.alias("summary"))

    def _ask(self, system_prompt: str, text: Column) -> Column:
        return text_udf(partial(self._replies, system_prompt), "string")(text)

    def _replies(self, system_prompt: str, texts: pa.Array) -> pa.Array:
        system_message = Message(role="system", content=system_prompt)
        chats = [
            [system_message, Message(role="user", content=text)]
            for text in as_strings(texts)
        ]
        replies = self.model.reply_to_all(chats, self.options)
        for _, reply in zip(chats, replies, strict=True):
            if isinstance(reply, Exception):
                raise reply
        return pa.array(replies, pa.string())


def _null_int_column(name: str) -> Column:
    return lit(None).cast("int").alias(name)
