"""Tests for column expressions against hand-computed values and Python reference implementations."""

import math
import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit
from pyspark.sql.types import DecimalType

from tallyword.functions import dates, numbers, parsing, text
from tallyword.functions.semi_structured import only_objects, extract_json_strings
from tallyword.functions.vectors import cosine_similarity
from tallyword.functions.word_batch import WordBatch, as_strings
from tests.helpers import apply, make_df


def test_percentage_rounds_halves_away_from_zero_exactly(spark):
    rng = random.Random(1)
    cents = [
        (100, 3200),
        (-100, 3200),
        (100, -3200),
        (0, 5),
        (49_999_999_996, 10**15),
        (10**25, 1),
    ]
    cents += [
        (rng.randint(-(10**9), 10**9), rng.choice([8, 160, 3200, 999_983, -40_000]))
        for _ in range(500)
    ]
    amounts = [(Decimal(part) / 100, Decimal(whole) / 100) for part, whole in cents]
    df = make_df(spark, "part decimal(38,2), whole decimal(38,2)", amounts)
    for part, whole, result in df.select(
        "*", numbers.percentage("part", "whole")
    ).collect():
        exact = Fraction(part) * 10_000 / Fraction(whole)
        assert Fraction(result) * 100 == math.floor(abs(exact) + Fraction(1, 2)) * (
            1 if exact > 0 else -1
        )


def test_ratios_return_null_for_null_input_or_zero_denominator(spark):
    df = make_df(spark, "a int, b int", [(1, 0), (None, 1), (1, None)])
    assert set(
        df.select(numbers.percentage("a", "b"), numbers.safe_divide("a", "b")).collect()
    ) == {(None, None)}


def test_trailing_periods_include_start_date_and_future_dates(spark):
    days = [date(2024, 2, 28), date(2024, 2, 29), date(2030, 1, 1), None]
    as_of = date(2024, 3, 31)
    assert apply(
        spark, lambda day: dates.in_last_months(day, 1, as_of), days, "date"
    ) == [False, True, True, None]
    assert apply(
        spark, lambda day: dates.in_last_days(day, 31, as_of), days, "date"
    ) == [False, True, True, None]


def test_week_starts_on_sunday(spark):
    days = [date(2024, 11, 3), date(2024, 11, 4), date(2024, 11, 9)]
    assert apply(spark, dates.day_of_week, days, "date") == [0, 1, 6]
    assert apply(spark, dates.is_weekday, days, "date") == [False, True, False]


def test_timestamp_from_parts_ignores_daylight_saving(spark, settings):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    time = dates.time_from_parts(lit(2), lit(30), 5)
    timestamps = apply(
        spark,
        lambda day: dates.timestamp_from_parts(day, time),
        [date(2024, 3, 10), None],
        "date",
    )
    assert timestamps == [datetime(2024, 3, 10, 2, 30, 5), None]


def test_consecutive_days_generates_forward_and_backward_ranges(spark):
    date_ranges = [
        dates.consecutive_days(date(2024, 3, 1), 2, backward)
        for backward in (False, True)
    ]
    forward, backward = spark.range(1).select(*date_ranges).first()
    assert (forward, backward) == (
        [date(2024, 3, 1), date(2024, 3, 2)],
        [date(2024, 2, 29), date(2024, 3, 1)],
    )


def test_date_parsing_requires_valid_date_and_exact_format(spark):
    valid = {"2024-02-29": date(2024, 2, 29), "12/31/2024": date(2024, 12, 31)}
    invalid = ["2023-02-29", "2024-2-9", " 2024-02-09", "2024-02-09\n", "2024-02-09T10"]
    invalid += ["31/12/2024", "0000-01-01", "", None]
    assert apply(spark, parsing.parse_iso_or_us_date, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_amount_parsing_enforces_scale_and_precision(spark):
    valid = {
        "$1,234.50": "1234.50",
        "-$0.10": "-0.10",
        "$-3.00": "-3.00",
        "99999999.99": "99999999.99",
    }
    invalid = ["12", "12.5", "123456789.00", "(4.00)", "1e2", "4.00 ", "٣.٠٠", None]
    assert apply(spark, parsing.parse_amount, [*valid, *invalid]) == [
        *map(Decimal, valid.values()),
        *[None] * len(invalid),
    ]
    salaries = apply(
        spark,
        lambda col: parsing.parse_decimal(col, DecimalType(10, 2)),
        ["7", "7.25", "7.2", "-7"],
    )
    assert salaries == [Decimal(7), Decimal("7.25"), None, None]


@hypothesis.settings(max_examples=5, deadline=None, database=None)
@hypothesis.given(
    st.lists(
        st.text("aAbé İΣσ谢2²_'-.\t\n\xa0́🙂", max_size=20), min_size=20, max_size=60
    )
)
def test_tokens_bigrams_and_term_frequencies_match_python(spark, texts):
    df = make_df(spark, "text string", [(value,) for value in texts])
    columns = [
        text.words("text"),
        text.append_bigrams(text.words("text")),
        text.term_frequencies(text.terms("text")),
    ]
    for value, words, ngrams, frequencies, count in df.select(
        "text", *columns, text.count_terms("text")
    ).collect():
        terms = [term.lower() for term in regex.findall(r"[\p{L}\p{N}]+", value)]
        assert words == [word.lower() for word in regex.findall(r"\p{L}+", value)]
        assert ngrams == words + [
            f"{first} {second}" for first, second in zip(words, words[1:])
        ]
        assert frequencies == sorted(Counter(terms).items()) and count == len(terms)


@hypothesis.settings(deadline=None, database=None)
@hypothesis.given(
    st.lists(st.text("aAbé İΣσ谢2²_'-.\t\n\xa0\u0301🙂", max_size=12), max_size=8),
    st.booleans(),
)
def test_batch_tokenization_matches_per_row_tokenization(texts, include_digits):
    pattern = text.TERM if include_digits else text.WORD
    expected = [
        [word.lower() for word in regex.findall(pattern, value)] for value in texts
    ]
    batch = WordBatch(pa.array(["before", *texts, "after"])[1:-1], include_digits)
    vocabulary = as_strings(batch.vocabulary)
    actual = [(row, vocabulary[code]) for row, code in zip(batch.rows, batch.codes)]
    assert actual == [
        (row, word) for row, words in enumerate(expected) for word in words
    ]
    assert list(batch.frequencies(np.arange(len(texts)))) == [
        words.count(w) for words in expected for w in words
    ]


def test_only_valid_json_objects_are_parsed(spark):
    valid = ['{"a": "x"}', ' \n{"a": "x", "b": [1]} ']
    invalid = ['{"a": "x"} tail', '{"a": "x"}]', '{"a": "x"},1', '{"a": "x", "a": "y"}']
    invalid += ['[{"a": "x"}]', "{'a': 1}", "", None]
    assert apply(spark, only_objects, valid + invalid) == valid + [None] * 8
    payloads = [
        '{"a": "naïve", "é": 1, "è": 2}',
        '{"a": 1}',
        '{"a": null}',
        '{"A": "x"}',
        '{"a": "x"} tail',
    ]
    assert apply(
        spark, lambda col: extract_json_strings(col, ["a"])["a"], payloads
    ) == ["naïve", None, None, None, None]


def test_cosine_similarity_of_two_columns(spark):
    def compute_similarity_to_ones(vector):
        return cosine_similarity(vector, lit([1.0, 1.0]))

    vectors = [[2.0, 2.0], [1.0, -1.0], [0.0, 0.0], None]
    assert apply(spark, compute_similarity_to_ones, vectors, "array<float>") == [
        1.0,
        0.0,
        None,
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="differ in width"):
        apply(spark, compute_similarity_to_ones, [[1.0]], "array<float>")
