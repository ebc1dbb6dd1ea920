"""Parse natural-language questions into structured queries over a table.

The parser has no grammar. Phrases from all questions are joined to a vocabulary of measure and dimension names, the
table's own values and common English phrases. Each phrase is interpreted from its neighbours. A question with an
unknown word or an unused phrase is rejected, because ignoring it could change the answer.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from tallyword.functions.columns import ColumnOrName, nested_literal, literal_dataframe
from tallyword.operators.joins import join_lookup
from tallyword.operators.metrics import Metrics, explode_dimensions
from tallyword.sources.workspace import materialize

_NUMBER = r"-?\d{1,3}(?:,?\d{3}){0,5}(?:\.\d{1,6})?"
# Matches numbers, words, symbols that affect the meaning, and a misplaced comma that indicates a typo.
_TERM = rf"(?<![\p{{L}}\p{{N}}]){_NUMBER}(?![\p{{L}}\p{{N}}])|[\p{{L}}\p{{N}}]+|[<>=≤≥≠%]|(?<=\s),(?=\S)"

# Common English phrases, keyed by kind and canonical name.
_PHRASES = {
    "extreme": {
        "highest": "highest, largest, biggest, most, top, maximum",
        "lowest": "lowest, smallest, fewest, least, minimum",
    },
    "comparison": {
        ">": "more than, greater than, higher than, above, over",
        ">=": "at least, no less than",
        "<": "less than, lower than, below, under",
        "<=": "at most, no more than, up to",
        "=": "exactly",
    },
    "scope": {
        "in": "in, at, as, of, for, work in, work at, work as",
        "out": "not, not in, not at, not as, not work in, not work at, not work as, outside, outside of, except, "
        "except in, except for, other than",
    },
    "link": {"and": "and", "but": "but", "or": "or, nor"},
    "grouping": {"by": "by, per, each, every", "which": "which"},
    "filler": {
        "": "what, what s, is, are, there, the, a, an, who, that, with, do, does, has, have, we, our, all, work, "
        "works, working, people, employees, staff, show, me, tell, please"
    },
}


def normalize_phrase(value: ColumnOrName) -> Column:
    """Normalize a value to lowercase, space-separated terms. Null becomes '', which never matches a question."""
    return concat_ws(" ", _extract_terms(value))


def parse_questions(questions: DataFrame, df: DataFrame, metrics: Metrics) -> DataFrame:
    """Parse each distinct question into one row, keyed by `asked`. A null question is treated as ''.

    Rejected questions have a `reason`. The rest are described by `measure`; `dimension`, the group-by column;
    `extreme`, to select only the highest or lowest group; `<dimension>_in` and `<dimension>_out`, the values to include
    and exclude; `bounds` on the amount; and `conditions`, a readable summary of the filters. Values listed together are
    combined with OR.
    """
    distinct_questions = questions.select(
        coalesce("question", lit("")).alias("asked")
    ).distinct()
    phrases_df = materialize(
        _extract_phrases(
            distinct_questions.withColumn("terms", _extract_terms("asked")), df, metrics
        ),
        "phrases",
    )

    def get_filter_values(dimension: str, scope: str) -> Column:
        matches = _filter_matches(
            "value",
            lambda match: (match["name"] == dimension) & (match["scope"] == scope),
        )
        phrases = sort_array(array_distinct(matches["phrase"]))

        def is_in_every_condition(phrase: Column) -> Column:
            occurrences = F.filter(matches, lambda match: match["phrase"] == phrase)
            return (
                size(array_except(matches["condition"], occurrences["condition"])) == 0
            )

        # Replace values ruled out by another condition with a sentinel that matches no record.
        allowed_values = transform(
            phrases,
            lambda phrase: when(is_in_every_condition(phrase), phrase).otherwise("?"),
        )
        return phrases if scope == "out" else array_distinct(allowed_values)

    def parse_bound(match: Column) -> Column:
        limit = replace(match["after"]["phrase"], lit(",")).try_cast("decimal(24,6)")
        return struct(match["name"].alias("signs"), limit.alias("limit"))

    filters = {
        (name, scope): get_filter_values(name, scope)
        for name in metrics.dimensions
        for scope in ("in", "out")
    }
    filter_descriptions = [
        when(
            size(values) > 0,
            concat(
                lit(f"{name} {'=' if scope == 'in' else '<>'} "),
                array_join(values, " | "),
            ),
        )
        for (name, scope), values in filters.items()
    ]
    bound_descriptions = transform(
        _filter_matches("comparison"),
        lambda match: concat_ws(
            " ", lit(metrics.amount), match["name"], match["after"]["phrase"]
        ),
    )
    return phrases_df.select(
        "asked",
        _rejection_reason(metrics).alias("reason"),
        get(_filter_matches("measure")["name"], 0).alias("measure"),
        get(_breakdown_dimensions(), 0).alias("dimension"),
        _requested_extreme().alias("extreme"),
        *(values.alias(f"{name}_{scope}") for (name, scope), values in filters.items()),
        transform(_filter_matches("comparison"), parse_bound).alias("bounds"),
        concat_ws(", ", *filter_descriptions, bound_descriptions).alias("conditions"),
    )


def _extract_terms(text: ColumnOrName) -> Column:
    return regexp_extract_all(replace(lower(text), lit("?")), lit(_TERM), 0)


def _build_vocabulary(df: DataFrame, metrics: Metrics) -> DataFrame:
    """Return every known phrase with its kind and canonical name. For a dimension value, the name is its dimension."""
    phrases_by_kind = {
        kind: {name: text.split(", ") for name, text in synonyms.items()}
        for kind, synonyms in _PHRASES.items()
    } | {
        "measure": {
            name: measure.phrases for name, measure in metrics.measures.items()
        },
        "dimension": metrics.dimensions,
        "amount": {metrics.amount: metrics.amount_phrases},
    }
    entries = [
        (kind, name, phrase)
        for kind in phrases_by_kind
        for name, phrases in phrases_by_kind[kind].items()
        for phrase in phrases
    ]
    values = explode_dimensions(df, metrics.dimensions).select(
        lit("value"), "dimension", normalize_phrase("dimension_value")
    )
    return literal_dataframe(
        df.sparkSession, entries, "kind string, name string, phrase string"
    ).union(values.distinct())


def _find_all_matches(questions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Collect each question's numbers and vocabulary phrases into `matches`, sorted by position, including overlaps."""
    start = col("start")
    length = col("length")
    words = split("phrase", " ")
    # Only build n-grams whose first term and length match a vocabulary phrase.
    prefixes = vocabulary.select(
        words[0].alias("first_term"), size(words).alias("length")
    ).distinct()
    term_positions = questions.select(
        "*", posexplode("terms").alias("start", "first_term")
    )
    ngrams = (
        join_lookup(term_positions, prefixes, "first_term")
        .filter(start + length <= size("terms"))
        .select(
            "asked",
            start,
            length,
            array_join(F.slice("terms", start + 1, length), " ").alias("phrase"),
        )
    )
    numbers = term_positions.filter(
        col("first_term").rlike(rf"\A{_NUMBER}\z")
    ).selectExpr(
        "asked",
        "start",
        "1 AS length",
        "first_term AS phrase",
        "'number' AS kind",
        "'' AS name",
    )
    sorted_matches = sort_array(
        collect_list(struct("start", "length", "kind", "name", "phrase"))
    ).alias("matches")
    return (
        join_lookup(ngrams, vocabulary, "phrase")
        .unionByName(numbers)
        .groupBy("asked")
        .agg(sorted_matches)
    )


def _extract_phrases(
    questions: DataFrame, df: DataFrame, metrics: Metrics
) -> DataFrame:
    """Return each question's `unknown` terms and, in `found`, its non-filler phrases with their context."""

    def overlaps(match: Column, start: Column, length: Column | int) -> Column:
        return (match["start"] < start + length) & (
            start < match["start"] + match["length"]
        )

    def is_longest(match: Column) -> Column:
        start, length = match["start"], match["length"]
        return ~exists(
            "matches",
            lambda other: (other["length"] > length) & overlaps(other, start, length),
        )

    def add_context(match: Column, index: Column) -> Column:
        # A negation applies to the whole list of values that follows it.
        preceding = F.filter(
            F.slice("found", 1, index),
            lambda other: ~other["kind"].isin("value", "link", "dimension"),
        )
        modifier = try_element_at(preceding, lit(-1))
        return struct(
            *(match[name].alias(name) for name in ("kind", "name", "phrase")),
            when(modifier["name"] == "out", "out").otherwise("in").alias("scope"),
            modifier["kind"].eqNullSafe("scope").alias("is_scoped"),
            size(
                F.filter(preceding, lambda other: other["phrase"].startswith("work "))
            ).alias("condition"),
            get("found", index - 1).alias("before"),
            get("found", index + 1).alias("after"),
        )

    unknown_terms = F.filter(
        "terms",
        lambda _, index: ~exists("longest", lambda match: overlaps(match, index, 1)),
    )
    return (
        questions.join(
            _find_all_matches(
                questions, materialize(_build_vocabulary(df, metrics), "vocabulary")
            ),
            "asked",
            "left",
        )
        .withColumn("longest", F.filter(coalesce("matches", array()), is_longest))
        .withColumn(
            "found", F.filter("longest", lambda match: match["kind"] != "filler")
        )
        .select(
            "asked",
            unknown_terms.alias("unknown"),
            (size(array_distinct("longest.start")) < size("longest")).alias(
                "is_ambiguous"
            ),
            transform("found", add_context).alias("found"),
        )
    )


def _filter_matches(
    kind: str, predicate: Callable[[Column], Column] = lambda _: lit(True)
) -> Column:
    return F.filter("found", lambda match: (match["kind"] == kind) & predicate(match))


def _has_neighbour(match: Column, side: str, *kinds: str) -> Column:
    return coalesce(match[side]["kind"].isin(*kinds), lit(False))


def _breakdown_dimensions() -> Column:
    return array_distinct(
        _filter_matches(
            "dimension", lambda match: _has_neighbour(match, "before", "grouping")
        )["name"]
    )


def _is_which_question() -> Column:
    return array_contains(_filter_matches("grouping")["name"], "which")


def _requested_extreme() -> Column:
    """Return the extreme that a "which" question asks for: 'highest', 'lowest' or null.

    It comes from a standalone superlative, or from the first word of a measure phrase such as "lowest pay".
    """
    extreme_by_word = {
        word: extreme
        for extreme, words in _PHRASES["extreme"].items()
        for word in words.split(", ")
    }
    phrase = get(concat(_filter_matches("extreme"), _filter_matches("measure")), 0)[
        "phrase"
    ]
    extreme = try_element_at(
        nested_literal(extreme_by_word, "map<string, string>"),
        substring_index(phrase, " ", 1),
    )
    return when(_is_which_question(), extreme)


def _has_required_context(match: Column, role_dimension: str) -> Column:
    """Check that a phrase has the surrounding phrases required for its kind."""

    def has_dimension_value(side: str) -> Column:
        return _has_neighbour(match, side, "value") & (
            match[side]["name"] == match["name"]
        )

    is_between_values = _has_neighbour(match, "before", "value") & _has_neighbour(
        match, "after", "value"
    )
    is_value_list = (match["name"] != "but") & (
        match["before"]["name"] == match["after"]["name"]
    )
    preposition = substring_index(match["phrase"], " ", -1)
    precedes_role = match["after"]["name"] == role_dimension
    is_valid_preposition = when(preposition == "as", precedes_role).otherwise(
        ~precedes_role | ~preposition.isin("in", "at")
    )
    context_rules = {
        "link": when(is_between_values, is_value_list).otherwise(match["name"] != "or"),
        "scope": when(
            _has_neighbour(match, "after", "value"), is_valid_preposition
        ).otherwise(match["name"] == "in"),
        "amount": _has_neighbour(match, "after", "comparison"),
        "comparison": _has_neighbour(match, "after", "number")
        & _has_neighbour(match, "before", "amount", "link"),
        "number": _has_neighbour(match, "before", "comparison")
        & (size(_filter_matches("amount")) > 0),
        "grouping": _has_neighbour(match, "after", "dimension")
        & ((match["name"] == "which") == _requested_extreme().isNotNull()),
        "dimension": _has_neighbour(match, "before", "grouping")
        | (
            match["is_scoped"]
            & (has_dimension_value("before") | has_dimension_value("after"))
        ),
        "extreme": _has_neighbour(match, "after", "measure") & _is_which_question(),
        "measure": _is_which_question()
        | ~substring_index(match["phrase"], " ", 1).isin("most", "fewest"),
    }
    return coalesce(
        *(when(match["kind"] == kind, rule) for kind, rule in context_rules.items()),
        lit(True),
    )


def _rejection_reason(metrics: Metrics) -> Column:
    """Return the reason a question is rejected, or null if it was parsed successfully."""
    unused_matches = F.filter(
        "found", lambda match: ~_has_required_context(match, metrics.role)
    )
    num_measures = size(_filter_matches("measure"))
    return (
        when(
            size("unknown") > 0,
            concat(lit("unknown words: "), array_join("unknown", " ")),
        )
        .when(col("is_ambiguous"), "a name in it has several meanings")
        .when(num_measures == 0, "it names no figure")
        .when(
            (num_measures > 1) | (size(_breakdown_dimensions()) > 1),
            "it asks for several figures or breakdowns",
        )
        .when(
            size(unused_matches) > 0,
            concat(lit("no use for: "), array_join(unused_matches["phrase"], ", ")),
        )
    )
