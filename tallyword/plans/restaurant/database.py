"""Register the restaurant database in the session catalog for SQL-only users and tools."""

import math
from datetime import date
from functools import partial
from pathlib import Path
from string import Template
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod

from tallyword.functions.columns import literal_dataframe
from tallyword.functions.numbers import MONEY_TYPE, money_sum
from tallyword.operators.partitioning import (
    estimated_bytes,
    target_parallelism,
    run_concurrently,
    estimate_task_count,
)
from tallyword.plans.restaurant import DEFAULT_AS_OF
from tallyword.plans.restaurant.views import ALL_TIME_VIEWS, AS_OF_VIEWS
from tallyword.sources import storage
from tallyword.sources.restaurant import read_restaurant
from tallyword.sources.restaurant_schema import DIMENSIONS, FACTS, ORDER_ITEMS, ORDERS
from tallyword.sources.spec import TableSpec
from tallyword.sources.workspace import new_folder

RAW, ANALYTICS = "raw_data", "analytics"

_MIN_BUCKETS = 8
_PLACED_ORDERS_SEMI_JOIN = (
    "SEMI JOIN (SELECT /*+ SHUFFLE_HASH */ order_id FROM placed) USING (order_id)"
)
_OBJECTS = {
    RAW: [spec.name for spec in (*FACTS, *DIMENSIONS)],
    ANALYTICS: [view.__name__ for view in (*ALL_TIME_VIEWS, *AS_OF_VIEWS)],
}
_REPORT_SCHEMA = f"schema_name string, object_name string, object_type string, row_count bigint, revenue_sum {MONEY_TYPE}"


def restaurant_catalog_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    bucket_bytes: int = 256 << 20,
) -> DataFrame:
    """Create the raw tables and twenty views in the catalog, and report row counts and revenue from a new session.

    Tables are created in the `raw_data` schema as plain Parquet directories under `out_dir`, and views in
    `analytics`. Both persist for the lifetime of the catalog and do not depend on this library. Views reflect rows
    appended to their tables later. A rebuild points the tables at new directories and leaves the old ones in place.

    Tables with a date column are partitioned by a derived column such as order_month (202501 for January 2025), so
    date-filtered views can prune partitions. Rows appended with a null month are scanned by every view. Orders and
    order items are bucketed identically by order_id, so they join without a shuffle. Each bucket is joined by a
    single task, so it is limited to about a million order items or `bucket_bytes` of order item data.
    """
    out_dir = storage.qualify_path(spark, out_dir or new_folder(spark, "database"))
    for schema in _OBJECTS:
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {{folder}}",
            folder=f"{out_dir}/{schema}",
        )

    orders, order_items = (
        read_restaurant(spark, data_dir, spec.name) for spec in (ORDERS, ORDER_ITEMS)
    )
    num_tasks = max(estimate_task_count(orders), estimate_task_count(order_items))
    min_buckets = min(spark.sparkContext.defaultParallelism, _MIN_BUCKETS)
    buckets = max(
        min_buckets, num_tasks, math.ceil(estimated_bytes(order_items) / bucket_bytes)
    )
    buckets = min(
        buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )

    def load_table(spec: TableSpec) -> None:
        df = spec.conform(read_restaurant(spark, data_dir, spec.name))
        table, version = f"{RAW}.{spec.name}", uuid4().hex
        writer = _build_table_writer(
            df, spec, buckets if spec in (ORDERS, ORDER_ITEMS) else None
        )
        writer.saveAsTable(
            f"{table}_{version}",
            "parquet",
            path=f"{out_dir}/{RAW}/{spec.name}-{version}",
        )
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(f"ALTER TABLE {table}_{version} RENAME TO {table}")

    with target_parallelism(spark, num_tasks):
        run_concurrently(
            spark, [partial(load_table, spec) for spec in (*FACTS, *DIMENSIONS)]
        )
    for definition in _view_definitions(as_of):
        spark.sql(definition)
    with target_parallelism(new_session := spark.newSession(), num_tasks):
        return literal_dataframe(
            spark, _collect_report_rows(new_session), _REPORT_SCHEMA
        )


def _build_table_writer(
    df: DataFrame, spec: TableSpec, buckets: int | None
) -> DataFrameWriter:
    """Return a writer configured with the table's partitioning and bucketing.

    Rebalancing coalesces a small bucket or month into one file and splits a large one across tasks.
    """
    partition_cols = (
        {spec.dated_by.replace("date", "month"): spec.month()} if spec.dated_by else {}
    )
    layout = partition_cols | (
        {"_bucket": pmod(F.hash("order_id"), lit(buckets))} if buckets else {}
    )
    writer = (
        df.withColumns(layout).hint("rebalance", *layout).drop("_bucket").write
        if layout
        else df.write
    )
    writer = writer.partitionBy(*partition_cols) if partition_cols else writer
    return writer.bucketBy(buckets, "order_id") if buckets else writer


def _view_definitions(as_of: date) -> list[str]:
    def render_sql(name: str, **params: object) -> str:
        text = (Path(__file__).parent / "ddl" / f"{name}.sql").read_text(
            encoding="utf-8"
        )
        return Template(text).substitute(as_of=f"DATE '{as_of.isoformat()}'", **params)

    first_day = f"DATE '{as_of.replace(day=1).isoformat()}'"
    month_filter = f"analytics.is_since(order_date, order_month, {first_day}) AND order_date <= last_day({first_day})"
    return render_sql(
        "analytics",
        sales_of_one_month=render_sql("recent_sales", months=1),
        sales_of_three_months=render_sql("recent_sales", months=3),
        totals_of_all_time=render_sql("line_totals", period="true", narrowing=""),
        totals_of_this_month=render_sql(
            "line_totals", period=month_filter, narrowing=_PLACED_ORDERS_SEMI_JOIN
        ),
    ).split(";\n")[:-1]


def _collect_report_rows(session: SparkSession) -> list[tuple]:
    """Return one report row per table and view, read from a new session with no temporary objects registered."""

    def summarize_object(schema: str, name: str, object_type: str) -> tuple:
        df = session.table(f"{schema}.{name}")
        revenue = (
            col("total_revenue")
            if "total_revenue" in df.columns
            else lit(None).cast(MONEY_TYPE)
        )
        return (
            schema,
            name,
            object_type,
            *df.agg(count("*"), money_sum(revenue).cast("string")).first(),
        )

    tasks = []
    for schema, names in _OBJECTS.items():
        existing, views = (
            {
                row[1]
                for row in session.sql(f"SHOW {object_type} IN {schema}")
                .filter("NOT isTemporary")
                .collect()
            }
            for object_type in ("TABLES", "VIEWS")
        )
        if missing := set(names) - existing:
            raise RuntimeError(
                f"a new session does not find {sorted(missing)} in {schema}"
            )
        tasks += [
            partial(
                summarize_object, schema, name, "view" if name in views else "table"
            )
            for name in names
        ]
    return run_concurrently(session, tasks)
