"""Data quality audits that count violations of declared but unenforced constraints."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallyword.functions.columns import literal_dataframe
from tallyword.functions.numbers import percentage
from tallyword.operators.joins import union_all


@dataclass(frozen=True)
class KeyCheck:
    """A key constraint on a table column. For a foreign key, `parent` is a single-column DataFrame of valid values."""

    table: str
    column: str
    parent: DataFrame | None = None


def audit_keys(
    tables: Mapping[str, DataFrame], checks: Sequence[KeyCheck]
) -> DataFrame:
    """Return one row of counts per check. Violations are duplicate primary keys and orphaned foreign keys.

    Each table is read once for all its checks. Values are matched to parent keys in one aggregation instead of joins.
    """
    indexed_checks = list(enumerate(checks))

    def unpivot_keys(
        df: DataFrame, columns: Mapping[int, str], is_parent: bool
    ) -> DataFrame:
        key_cols = [
            col(column).cast("string").alias(str(i)) for i, column in columns.items()
        ]
        unpivoted = df.select(*key_cols).unpivot([], None, "check", "value")
        return unpivoted.select(
            col("check").cast("int"), "value", lit(is_parent).alias("is_parent")
        )

    table_keys = [
        unpivot_keys(
            tables[name],
            {i: check.column for i, check in indexed_checks if check.table == name},
            False,
        )
        for name in dict.fromkeys(check.table for check in checks)
    ]
    parent_keys = [
        unpivot_keys(c.parent, {i: c.parent.columns[0]}, True)
        for i, c in indexed_checks
        if c.parent
    ]
    key_stats = (
        union_all(table_keys + parent_keys)
        .groupBy("check", "value")
        .agg(
            count_if(~col("is_parent")).alias("rows"),
            bool_or("is_parent").alias("in_parent"),
        )
    )
    is_primary = col("check").isin(
        [i for i, check in indexed_checks if check.parent is None]
    )
    is_violation = isnotnull("value") & when(is_primary, col("rows") > 1).otherwise(
        ~col("in_parent")
    )
    counts = key_stats.groupBy("check").agg(
        F.sum("rows").alias("checked_rows"),
        F.sum(when(isnull("value"), col("rows"))).alias("null_rows"),
        count_if(is_violation).alias("bad_values"),
        F.sum(when(is_violation, col("rows"))).alias("bad_rows"),
    )
    metadata = [
        (i, c.table, c.column, "primary" if c.parent is None else "foreign")
        for i, c in indexed_checks
    ]
    schema = "check int, table_name string, column_name string, kind string"
    return (
        literal_dataframe(key_stats.sparkSession, metadata, schema)
        .join(counts, "check", "left")
        .drop("check")
        .fillna(0)
    )


def audit_values(
    df: DataFrame, allowed_values: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per column and disallowed value (including null), with its count and percentage of all rows."""
    column_checks = [
        struct(
            lit(column).alias("column_name"),
            col(column).alias("bad_value"),
            (col(column).isNull() | ~col(column).isin(*values)).alias("is_bad"),
        )
        for column, values in allowed_values.items()
    ]
    total_rows = df.agg(count("*")).scalar()
    return (
        df.select(inline(array(*column_checks)))
        .filter("is_bad")
        .groupBy("column_name", "bad_value")
        .agg(count("*").alias("bad_rows"))
        .withColumn("bad_percentage", percentage("bad_rows", total_rows))
    )
