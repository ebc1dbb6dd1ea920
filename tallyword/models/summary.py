"""Summarizers: functions that map a text column to struct(sentence_count, summary)."""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tallyword.functions.python import text_udf
from tallyword.functions.word_batch import WordBatch, as_strings

Summarizer = Callable[[Column], Column]


def key_sentences(text: Column, limit: int = 3) -> Column:
    """Summarize with the stub extractive model. Each text is scored independently, so no shuffle is needed."""
    return text_udf(
        partial(pick_key_sentences, limit=limit),
        "struct<sentence_count: int, summary: string>",
    )(text)


def summaries_of(texts: Sequence[str]) -> list[str]:
    """Return the summary of each text, without the sentence count."""
    return as_strings(
        pick_key_sentences(pa.array(texts, pa.large_string())).field("summary")
    )


def pick_key_sentences(texts: pa.Array, limit: int = 3) -> pa.StructArray:
    """Return each text's sentence count and its top sentences by mean word frequency within the text (Luhn, 1958).

    A sentence ends at a newline, or at a space after '.', '!' or '?'. Ties go to the earlier sentence.
    """
    for terminator in ".!?":
        texts = pc.replace_substring(texts, f"{terminator} ", f"{terminator}\n")
    lines = pc.split_pattern(texts, "\n")
    trimmed = pa.ListArray.from_arrays(
        lines.offsets, pc.ascii_trim_whitespace(lines.flatten())
    )
    counts, top_sentences = select_top_sentences(trimmed, limit, count_wordless=False)
    summaries = pc.binary_join(top_sentences, pa.scalar(" ", texts.type))
    return pa.StructArray.from_arrays(
        [counts, summaries], ["sentence_count", "summary"]
    )


def select_top_sentences(
    texts: pa.ListArray, limit: int, count_wordless: bool
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the sentence count and the top `limit` sentences, in original order, for each list of sentences.

    Sentences without words score 0 if `count_wordless` is set, and are excluded otherwise.
    """
    sentences = texts.flatten()
    parent_indices = pc.list_parent_indices(texts).to_numpy()
    words = WordBatch(sentences)
    lengths = np.bincount(words.rows, minlength=len(sentences))
    candidate_indices = np.flatnonzero((lengths > 0) | count_wordless)
    scores = np.bincount(
        words.rows, words.frequencies(parent_indices), len(sentences)
    ) / lengths.clip(min=1)

    text_indices = parent_indices[candidate_indices]
    sort_order = np.lexsort((-scores[candidate_indices], text_indices))
    ranks = np.arange(len(text_indices)) - np.searchsorted(text_indices, text_indices)
    selected = np.sort(candidate_indices[sort_order[ranks < limit]])
    counts = np.bincount(text_indices, minlength=len(texts))
    return counts, pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts.clip(max=limit))), sentences.take(selected)
    )
