"""Surface-level text statistics used by the quality filters."""

from collections.abc import Sequence
from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from tallyword.functions.columns import ColumnOrName
from tallyword.llm.arrays import factorize, first_occurrence_mask, sums
from tallyword.llm.steps import Columns, map_texts
from tallyword.llm.texts import Words, disjoint_slices

# Maps each statistic to the characters it counts.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": ascii_uppercase,
    "n_digits": digits,
    "n_stops": ".!?",
}
_SHORT_WORD_BYTES = 3

STATISTICS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_short_words",
    "n_distinct_words",
    "n_repeat_words",
)


def text_statistics(
    documents: DataFrame, keep: Sequence[ColumnOrName] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and the STATISTICS of each full text. All counts are 0 for a null or empty text.

    Words are delimited by ASCII whitespace, and word_chars counts their code points. Lines are split on line feeds
    and counted only if they contain a word; n_dup_lines counts duplicates of an earlier line. n_repeat_words counts
    the words covered by any repeated trigram, including its first occurrence. All comparisons are case-sensitive.
    """
    return map_texts(
        documents,
        _compute_statistics,
        ", ".join(f"{name} bigint" for name in STATISTICS),
        keep,
    )


def share(numerator: str, denominator: str) -> Column:
    """Return the ratio of two count columns, clamping the denominator to at least 1 so that 0 / 0 gives 0."""
    return col(numerator) / greatest(col(denominator), lit(1))


def _compute_statistics(batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    return {
        "n_words": words.counts,
        **_character_stats(words),
        **_line_stats(words),
        **_repetition_stats(words),
    }


def _character_stats(words: Words) -> Columns:
    class_by_byte = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), start=1):
        class_by_byte[list(characters.encode())] = class_id
    class_by_byte[0x80:0xC0] = continuation_class = len(_CHARACTER_CLASSES) + 1
    classes = class_by_byte.take(words.data)
    positions = np.flatnonzero(classes > 0)
    classes, offsets = classes[positions], np.searchsorted(positions, words.bounds)
    lengths = words.ends - words.starts
    return {
        name: sums(classes == class_id, offsets)
        for class_id, name in enumerate(_CHARACTER_CLASSES, start=1)
    } | {
        "word_chars": sums(lengths, words.offsets)
        - sums(classes == continuation_class, offsets),
        "n_short_words": sums(lengths <= _SHORT_WORD_BYTES, words.offsets),
    }


def _line_stats(words: Words) -> Columns:
    newlines = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.concatenate([words.bounds[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([words.bounds[1:], newlines]))
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    offsets = np.searchsorted(starts, words.bounds)
    line_codes = _factorize_per_text(disjoint_slices(words.data, starts, ends), offsets)
    return {
        "n_lines": np.diff(offsets),
        "n_dup_lines": sums(~first_occurrence_mask(line_codes), offsets),
    }


def _repetition_stats(words: Words) -> Columns:
    codes = _factorize_per_text(
        disjoint_slices(words.data, words.starts, words.ends), words.offsets
    )
    is_repeated = np.bincount(codes)[codes] > 1
    # Codes are never shared between texts, so a trigram that spans a text boundary occurs only once.
    starts = np.flatnonzero(is_repeated[:-2] & is_repeated[1:-1] & is_repeated[2:])
    trigrams = factorize(
        factorize(codes[starts] * len(codes) + codes[starts + 1]) * len(codes)
        + codes[starts + 2]
    )
    in_repeated_trigram = np.zeros(len(codes), bool)
    in_repeated_trigram[
        starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)
    ] = True
    return {
        "n_distinct_words": sums(first_occurrence_mask(codes), words.offsets),
        "n_repeat_words": sums(in_repeated_trigram, words.offsets),
    }


def _factorize_per_text(strings: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Assign an integer code to each distinct (text, string) pair."""
    text_indices = np.arange(len(offsets) - 1).repeat(np.diff(offsets))
    return factorize(text_indices * len(strings) + factorize(strings))
