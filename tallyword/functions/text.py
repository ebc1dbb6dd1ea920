"""Tokenization of text into words and terms.

A word is a maximal run of Unicode letters, and a term is a maximal run of letters or digits. Both are lowercased;
there is no stemming or Unicode normalization.
"""

import re
from collections.abc import Iterable
from itertools import pairwise

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from tallyword.functions.columns import ColumnOrName, as_column, bind_once

WORD = r"\p{L}+"
TERM = r"[\p{L}\p{N}]+"

# Matches an English negation and the one or two words after it.
_NEGATION = r"\b(?:neither|never|no|nor|not|without)\b"
NEGATED_PHRASE = (
    rf"(?i)(?=[nw])(?:{_NEGATION}|n['’]t)(?:\h+(?!{_NEGATION})\p{{L}}+){{1,2}}"
)

_WORD_PATTERN = regex.compile(WORD)
_ASCII_WORD_PATTERN = re.compile("[a-z]+")


def words(text: ColumnOrName) -> Column:
    """Tokenize text into words, preserving order."""
    return _extract_lowercase_matches(text, WORD)


def words_sql(text: str) -> str:
    """Return the SQL equivalent of `words` for the SQL expression `text`."""
    return f"transform(regexp_extract_all({text}, r'{WORD}', 0), word -> lower(word))"


def terms(text: ColumnOrName) -> Column:
    """Tokenize text into terms, preserving order."""
    return _extract_lowercase_matches(text, TERM)


def count_terms(text: ColumnOrName) -> Column:
    """Count the terms in the text, including duplicates. Null input returns 0."""
    return coalesce(regexp_count(text, lit(TERM)), lit(0)).cast("long")


def count_spaces(text: ColumnOrName) -> Column:
    """Count the ASCII space characters in the text."""
    return octet_length(text) - octet_length(replace(text, lit(" ")))


def count_in_vocabulary(tokens: Column, vocabulary: Iterable[str]) -> Column:
    """Count the tokens that are in `vocabulary`, including duplicates."""
    return array_size(F.filter(tokens, lambda token: token.isin(*vocabulary)))


def remove_negated_phrases(text: ColumnOrName) -> Column:
    """Remove negated phrases from English text."""
    return regexp_replace(text, NEGATED_PHRASE, " ")


def has_letter(text: ColumnOrName) -> Column:
    """Check whether the text contains at least one Unicode letter."""
    return as_column(text).rlike(WORD)


def append_bigrams(tokens: Column) -> Column:
    """Return the tokens followed by their space-joined bigrams."""

    def build_bigrams(unigrams: Column) -> Column:
        next_tokens = F.slice(unigrams, 2, array_size(unigrams))
        return transform(
            next_tokens, lambda next_token, i: concat_ws(" ", unigrams[i], next_token)
        )

    return bind_once(tokens, lambda unigrams: concat(unigrams, build_bigrams(unigrams)))


def term_frequencies(tokens: Column) -> Column:
    """Return struct(term, term_count) for each distinct token. Counting within the row avoids a shuffle."""

    def run_length_encode(sorted_tokens: Column) -> Column:
        end_markers = transform(
            sorted_tokens,
            lambda term, i: when(~term.eqNullSafe(get(sorted_tokens, i + 1)), i),
        )
        return bind_once(
            array_compact(end_markers),
            lambda run_ends: transform(
                run_ends,
                lambda run_end, run_index: struct(
                    get(sorted_tokens, run_end).alias("term"),
                    (run_end - coalesce(get(run_ends, run_index - 1), lit(-1)))
                    .cast("long")
                    .alias("term_count"),
                ),
            ),
        )

    return bind_once(sort_array(tokens), run_length_encode)


def tokenize_words(text: str) -> list[str]:
    """Tokenize a Python string the same way as `words`, for use inside tasks."""
    if text.isascii():
        return _ASCII_WORD_PATTERN.findall(text.lower())
    return [word.lower() for word in _WORD_PATTERN.findall(text)]


def cues_in(text: str) -> set[str]:
    """Return the distinct unigrams and bigrams of a Python string, matching `append_bigrams(words(...))`."""
    tokens = tokenize_words(text)
    return {*tokens, *map(" ".join, pairwise(tokens))}


def _extract_lowercase_matches(text: ColumnOrName, pattern: str) -> Column:
    """Extract all matches of `pattern` in lowercase.

    Lowercasing before tokenizing is twice as fast and equivalent, except for two uppercase letters: İ becomes a
    letter plus a combining mark, and Σ is context-sensitive. Texts containing either are tokenized first.
    """

    def extract_matches(value: Column) -> Column:
        tokenized_first = transform(regexp_extract_all(value, lit(pattern), 0), lower)
        lowered_first = regexp_extract_all(lower(value), lit(pattern), 0)
        return when(
            value.contains("İ") | value.contains("Σ"), tokenized_first
        ).otherwise(lowered_first)

    return bind_once(as_column(text), extract_matches)
