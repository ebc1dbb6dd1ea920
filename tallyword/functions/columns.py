"""Helpers for composing column expressions."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    element_at,
    from_json,
    inline,
    lit,
    transform,
    when,
)
from pyspark.sql.types import StructType

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing Columns through unchanged."""
    return col(value) if isinstance(value, str) else value


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row no matter how often `func` references it."""
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns in a `select`, evaluating it once per row even if fields are reused or filtered."""
    return inline(array(struct))


def nested_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a single literal. `F.lit` would build an expression for each element."""
    return from_json(lit(json.dumps(value)), data_type)


def literal_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """A few rows of settings as a DataFrame. Unlike `createDataFrame`, reading it starts no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = nested_literal(
        [dict(zip(schema.names, row)) for row in rows],
        f"array<{schema.simpleString()}>",
    )
    return spark.range(1, numPartitions=1).select(inline(records))


def argmax_label(labels: list[str], scores: Column) -> Column:
    """Return struct(label, score) for the maximum of an array of per-label scores, or null if all are null."""

    def select_top_label(bound_scores: Column) -> Column:
        max_score = array_max(bound_scores)
        label = element_at(
            nested_literal(labels, "array<string>"),
            array_position(bound_scores, max_score).cast("int"),
        )
        return when(
            max_score.isNotNull(),
            F.struct(label.alias("label"), max_score.alias("score")),
        )

    return bind_once(scores, select_top_label)
