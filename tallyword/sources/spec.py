"""Declarative table schemas and constraints."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, length, lit, when, year
from pyspark.sql.types import StructField, StructType


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and constraints.

    Loads apply `defaults` (SQL expressions) and `max_lengths` (in code points). `primary_key`, `parents` (foreign key
    column to parent table) and `allowed_values` are not enforced; the audit jobs report violations. If `dated_by` is
    set, the table is partitioned by the month of that date column.
    """

    name: str
    columns: str
    primary_key: str | None = None
    parents: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    allowed_values: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    dated_by: str | None = None

    @cached_property
    def schema(self) -> StructType:
        """The table schema, with each column's constraints as field metadata."""
        base_schema = StructType.fromDDL(self.columns)
        return StructType(
            [
                StructField(c.name, c.dataType, metadata=self._rules(c.name))
                for c in base_schema
            ]
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Align `df` to the schema by column name. Missing columns get their default or null; existing nulls are kept.

        Raises ValueError if a column is undeclared or has the wrong type.
        """
        expected_types = {
            column.name: column.dataType.simpleString() for column in self.schema
        }
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{name} {dtype}"
            for name, dtype in actual_types.items()
            if expected_types.get(name) != dtype
        ]
        if mismatches:
            raise ValueError(f"{self.name} does not declare {', '.join(mismatches)}")
        return df.selectExpr(
            *(
                (
                    name
                    if name in actual_types
                    else f"CAST({self.defaults.get(name, 'NULL')} AS {dtype}) AS {name}"
                )
                for name, dtype in expected_types.items()
            )
        )

    def month(self) -> Column | None:
        """Return the month partition expression (e.g. 202501, or 0 for a null date), or None if unpartitioned."""
        if not self.dated_by:
            return None
        return coalesce(100 * year(self.dated_by) + F.month(self.dated_by), lit(0))

    def length_problem(self) -> Column:
        """Return a column describing each row's first max length violation, or null if it has none."""
        violations = [
            when(length(name) > limit, f"{name} is longer than {limit} characters")
            for name, limit in self.max_lengths.items()
        ]
        return coalesce(*violations, lit(None).cast("string"))

    def _rules(self, column: str) -> dict:
        constraints = {
            "primary_key": column == self.primary_key,
            "parent": self.parents.get(column),
            "default": self.defaults.get(column),
            "max_length": self.max_lengths.get(column),
        }
        return {name: value for name, value in constraints.items() if value}
