"""Answer a table of natural-language questions about metrics, such as "What is the average salary in Sales?".

`question_reading` parses each question into a measure, filters and a group-by dimension. The table is then
pre-aggregated once for each combination of columns that the questions use, and the questions are joined to the result.
"""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    explode,
    expr,
    forall,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    size,
    try_element_at,
    when,
)

from tallyword.functions.columns import nested_literal
from tallyword.operators.joins import join_lookup
from tallyword.operators.metrics import Metrics
from tallyword.operators.question_reading import normalize_phrase, parse_questions
from tallyword.sources.workspace import materialize

INTERPRETATION_COLUMNS = ("measure", "conditions", "dimension")


def answer_questions(
    questions: DataFrame, df: DataFrame, metrics: Metrics
) -> DataFrame:
    """Answer each row's `question` from `df`, rejecting questions that cannot be fully parsed.

    Adds status, group_value, answer, reason and the interpretation: measure, conditions and dimension. The status is
    'answered', 'nobody' if no record matches the filters, or 'not_understood', the only status with a reason.

    A breakdown returns one row per lowercased value, including null. Asking for the highest or lowest group returns all
    tied groups, excluding null. A null value never matches a filter on its column, even "not in Sales".
    """
    parsed_df = materialize(parse_questions(questions, df, metrics), "questions")
    answers = materialize(
        _compute_answers(parsed_df.filter("reason IS NULL"), df, metrics), "answers"
    )
    sort_key = F.round(
        when(col("extreme") == "lowest", -col("answer")).otherwise(col("answer")), 8
    )
    rank = F.rank().over(Window.partitionBy("asked").orderBy(sort_key.desc()))
    top_answers = (
        answers.dropna().withColumn("place", rank).filter("place = 1").drop("place")
    )
    selected_answers = (
        answers.filter(isnull("extreme"))
        .unionByName(top_answers)
        .drop("extreme")
        .withColumn("is_met", lit(True))
    )

    is_unmatched = isnull("reason") & isnull("is_met")
    default_answers = nested_literal(
        {name: m.of_nothing for name, m in metrics.measures.items()},
        "map<string, double>",
    )
    results = parsed_df.join(selected_answers, "asked", "left").select(
        "asked",
        when(col("is_met"), "answered")
        .when(is_unmatched, "nobody")
        .otherwise("not_understood")
        .alias("status"),
        "group_value",
        when(is_unmatched, try_element_at(default_answers, col("measure")))
        .otherwise(col("answer"))
        .alias("answer"),
        "reason",
        *(
            when(isnull("reason"), col(name)).alias(name)
            for name in INTERPRETATION_COLUMNS
        ),
    )
    keyed_questions = questions.withColumn("asked", coalesce("question", lit("")))
    return join_lookup(keyed_questions, materialize(results, "outcomes"), "asked").drop(
        "asked"
    )


def _compute_answers(
    parsed_df: DataFrame, df: DataFrame, metrics: Metrics
) -> DataFrame:
    """Compute per-group answers for each question that matches at least one record."""
    dimensions = list(metrics.dimensions)
    usage_flags = [
        (size(f"{name}_in") + size(f"{name}_out") > 0)
        | col("dimension").eqNullSafe(name)
        for name in dimensions
    ]
    join_dimensions = [when(size(f"{name}_in") > 0, name) for name in dimensions]
    # Join each question to the aggregates for the columns it uses, keyed on its first dimension with an include list.
    keyed_questions = parsed_df.withColumns(
        {
            "uses": array(*usage_flags, size("bounds") > 0),
            "anchor": coalesce(*join_dimensions, lit("")),
        }
    )
    join_values = coalesce(
        _select_by_name("anchor", dimensions, lambda name: col(f"{name}_in")), lit([""])
    )
    aggregates = _preaggregate_by_shape(
        df,
        metrics,
        [
            shape.asDict()
            for shape in keyed_questions.select("uses", "anchor").distinct().collect()
        ],
    )

    joined_df = join_lookup(
        aggregates,
        keyed_questions.withColumn("anchored", explode(join_values)),
        ["uses", "anchor", "anchored"],
    )
    within_bounds = forall(
        "bounds", lambda bound: _satisfies_bound(col("amount"), bound)
    )
    answer = _select_by_name(
        "measure",
        metrics.measures,
        lambda name: expr(metrics.measures[name].of_sums).cast("double"),
    )
    return (
        joined_df.filter(
            reduce(and_, map(_matches_dimension_filter, dimensions), within_bounds)
        )
        .groupBy(
            "asked",
            "measure",
            "extreme",
            lower(_select_by_name("dimension", dimensions, col)).alias("group_value"),
        )
        .agg(answer.alias("answer"))
        .drop("measure")
    )


def _preaggregate_by_shape(
    df: DataFrame, metrics: Metrics, shapes: list[dict]
) -> DataFrame:
    """Compute the measures' partial aggregates for each query shape, grouped by the columns that shape uses."""
    amount = col(metrics.amount)
    columns = {name: col(name) for name in metrics.dimensions} | {"amount": amount}
    group_keys = [
        when(col("uses")[index], column).alias(name)
        for index, (name, column) in enumerate(columns.items())
    ]
    aggregates = (
        df.select(
            "*",
            inline(
                nested_literal(
                    shapes, "array<struct<uses: array<boolean>, anchor: string>>"
                )
            ),
        )
        .groupBy("uses", "anchor", *group_keys)
        .agg(
            count("*").alias("records"),
            count(amount).alias("amounts"),
            F.sum(amount).alias("total"),
            F.min(amount).alias("least"),
            F.max(amount).alias("most"),
        )
        .withColumns(
            {f"{name}_phrase": normalize_phrase(name) for name in metrics.dimensions}
        )
    )
    join_key = _select_by_name(
        "anchor", metrics.dimensions, lambda name: col(f"{name}_phrase")
    )
    return materialize(
        aggregates.withColumn("anchored", coalesce(join_key, lit(""))), "sums"
    )


def _select_by_name(
    selector_column: str, names: Iterable[str], get_value: Callable[[str], Column]
) -> Column:
    return coalesce(
        *(when(col(selector_column) == name, get_value(name)) for name in names)
    )


def _matches_dimension_filter(dimension: str) -> Column:
    value, included, excluded = (
        col(f"{dimension}_{suffix}") for suffix in ("phrase", "in", "out")
    )
    is_not_excluded = isnotnull(dimension) & ~array_contains(excluded, value)
    return ((size(included) == 0) | array_contains(included, value)) & (
        (size(excluded) == 0) | is_not_excluded
    )


def _satisfies_bound(amount: Column, bound: Column) -> Column:
    comparison = (
        when(amount < bound["limit"], "<")
        .when(amount == bound["limit"], "=")
        .when(amount > bound["limit"], ">")
    )
    return bound["signs"].contains(comparison)
