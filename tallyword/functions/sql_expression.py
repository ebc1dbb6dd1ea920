"""Expressions defined once in SQL and usable from both the DataFrame API and Spark SQL."""

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, call_function, expr, struct
from pyspark.sql.types import StructType

from tallyword.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class SqlExpression:
    """A SQL `body` with typed `parameters`, e.g. `length(text)` with `text STRING`. Spark inlines it into the query."""

    parameters: str
    body: str

    def __call__(self, *args: ColumnOrName) -> Column:
        """Apply the expression to the given columns, evaluating each argument once per row."""
        names = StructType.fromDDL(self.parameters).names
        bound_sql = self.body
        for name in names:
            bound_sql = bind_once_sql(name, f"given.{name}", bound_sql)
        args_struct = struct(
            *(
                as_column(value).alias(name)
                for value, name in zip(args, names, strict=True)
            )
        )
        return call_function(
            "transform", array(args_struct), expr(f"given -> {bound_sql}")
        )[0]

    def register(self, spark: SparkSession, name: str) -> None:
        """Register the expression as a temporary SQL function in the session."""
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({self.parameters}) RETURN {self.body}"
        )


def bind_once_sql(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"
