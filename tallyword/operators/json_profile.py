"""Data profiling for JSON string columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, when

from tallyword.functions.semi_structured import members, variant_to_int


def profile_keys(df: DataFrame, json_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return row_count and the count and sum of small integer values for each group and top-level json_key.

    Rows that do not contain a JSON object are skipped. Parsing a string costs several times as much as shuffling it,
    so identical strings are counted first and parsed once.
    """
    json_counts = df.groupBy(*by, json_col).agg(count("*").alias("copies"))
    int_value = col("number")
    occurrences = col("copies")
    return (
        json_counts.select(
            *by, occurrences, explode(members(json_col)).alias("json_key", "value")
        )
        .select(*by, occurrences, "json_key", variant_to_int("value").alias("number"))
        .groupBy(*by, "json_key")
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.sum(when(int_value.isNotNull(), occurrences).otherwise(0)).alias(
                "integer_count"
            ),
            F.sum(int_value * occurrences).alias("integer_sum"),
        )
    )
