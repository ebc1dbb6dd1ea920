"""Expose the project's tables, views and functions to Spark SQL."""

from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from tallyword.functions.sql_expression import SqlExpression
from tallyword.functions.vectors import cosine_similarity
from tallyword.models.sql_functions import SqlModels
from tallyword.plans.restaurant import DEFAULT_AS_OF
from tallyword.plans.restaurant.views import publish_views
from tallyword.plans.support.translation import build_glossary_translator
from tallyword.sources import storage
from tallyword.sources.inputs import INPUT_COLUMNS, input_path, read_input
from tallyword.sources.restaurant_schema import RAW_TABLES
from tallyword.sources.table import list_tables

_EXPRESSIONS = {
    "day_of_week": SqlExpression("day DATE", "dayofweek(day) - 1"),
    "time_from_parts": SqlExpression(
        "hours INT, minutes INT, seconds INT", "hours * 3600 + minutes * 60 + seconds"
    ),
    "timestamp_from_parts": SqlExpression(
        "day DATE, seconds INT",
        "timestampadd(SECOND, seconds, CAST(day AS TIMESTAMP_NTZ))",
    ),
    "cosine_similarity": cosine_similarity,
}


def register_sql_objects(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    models: SqlModels = SqlModels(),
) -> None:
    """Register the tables in `data_dir`, the restaurant views over them and all functions for use in `spark.sql`.

    `data_dir` may contain input tables or be the `out_dir` that jobs wrote their tables to. Registers the functions
    from `models`, plus cosine_similarity(a, b), day_of_week(day), time_from_parts(hours, minutes, seconds) and
    timestamp_from_parts(day, seconds).
    """
    available_inputs = [
        name
        for name in INPUT_COLUMNS
        if storage.exists(spark, input_path(data_dir, name))
    ]
    stored_tables = list_tables(spark, data_dir)
    for name in available_inputs:
        read_input(spark, data_dir, name).createOrReplaceTempView(name)
    for name, table in stored_tables.items():
        table.read().createOrReplaceTempView(f"`{name}`")
    if "pos_orders" in available_inputs or RAW_TABLES.keys() <= stored_tables.keys():
        publish_views(spark, data_dir, as_of)
    if "lookups" in available_inputs and not models.translator:
        models = replace(models, translator=build_glossary_translator(spark, data_dir))
    models.register(spark)
    for name, expression in _EXPRESSIONS.items():
        expression.register(spark, name)
