"""Named dimensions and measures over a table."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct


@dataclass(frozen=True)
class Measure:
    """A SQL aggregate, the lower-case phrases that refer to it in questions, and its value for empty input.

    `of_sums` computes the same measure from pre-aggregated groups with the columns records, amounts (the non-null
    count), total, least and most.
    """

    aggregate: str
    of_sums: str
    phrases: tuple[str, ...]
    of_nothing: float | None = None


@dataclass(frozen=True)
class Metrics:
    """A semantic model of a table's queryable dimensions and measures.

    `dimensions` maps string columns to the phrases that refer to them. `amount` is the column that measures aggregate;
    questions can compare it with a number using one of the `amount_phrases`. `role` names the dimension whose values
    follow "works as" in a question, while values of other dimensions follow "in" or "at".
    """

    dimensions: Mapping[str, tuple[str, ...]]
    measures: Mapping[str, Measure]
    amount: str
    amount_phrases: tuple[str, ...]
    role: str = ""

    def by_dimension(
        self,
        df: DataFrame,
        dimensions: Sequence[str],
        measures: Sequence[str],
        predicate: Column | str | None = None,
    ) -> DataFrame:
        """Aggregate `measures` by dimension and dimension_value, covering all `dimensions` in a single pass."""
        if unknown := [
            *set(dimensions) - set(self.dimensions),
            *set(measures) - set(self.measures),
        ]:
            raise ValueError(f"unknown dimensions or measures: {sorted(unknown)}")
        if predicate is not None:
            df = df.filter(predicate)
        aggregates = [
            expr(self.measures[name].aggregate).alias(name) for name in measures
        ]
        return (
            explode_dimensions(df, dimensions)
            .groupBy("dimension", "dimension_value")
            .agg(*aggregates)
        )


def explode_dimensions(df: DataFrame, dimensions: Iterable[str]) -> DataFrame:
    """Explode each row into one row per dimension, adding the columns dimension and dimension_value."""
    dimension_structs = [
        struct(lit(name).alias("dimension"), col(name).alias("dimension_value"))
        for name in dimensions
    ]
    return df.select("*", inline(array(*dimension_structs)))
