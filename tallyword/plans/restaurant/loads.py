"""Create and load the raw restaurant tables. Run these jobs with the same `out_dir`, then point the views at it."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from tallyword.functions.dates import in_last_days
from tallyword.kpi.load_checks import append_summary, recent_order_ids, table_summary
from tallyword.operators.joins import join_lookup, union_all
from tallyword.operators.partitioning import run_concurrently
from tallyword.plans.restaurant import DEFAULT_AS_OF
from tallyword.sources import restaurant_schema as schema
from tallyword.sources.deliveries import Delivery
from tallyword.sources.inputs import input_path
from tallyword.sources.restaurant import get_input_name, read_restaurant
from tallyword.sources.spec import TableSpec
from tallyword.sources.table import Table
from tallyword.sources.workspace import materialize, new_folder

# The fact tables to load, mapped to the amount column reported in each table's summary.
_LOADED_FACTS = {
    "orders": "total_amount",
    "order_items": "line_total",
    "employee_schedules": "labor_cost",
    "customer_reviews": None,
}


def restaurant_schema_setup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recreate all raw tables, load the location, menu and lookup dimensions, and list the loaded rows.

    Rows whose ID or name exceeds its length limit are quarantined in `rejected_rows` with the rejection reason.
    """
    out_dir = out_dir or new_folder(spark, "restaurant")
    for spec in schema.RAW_TABLES.values():
        Table(spark, f"{out_dir}/{spec.name}").create(spec.schema)

    writes, rejections = [], []
    for spec in schema.DIMENSIONS:
        df = spec.conform(read_restaurant(spark, data_dir, spec.name))
        error = spec.length_problem()
        writes.append(
            partial(
                Table(spark, f"{out_dir}/{spec.name}").append, df.filter(error.isNull())
            )
        )
        rejections.append(
            df.filter(error.isNotNull()).select(
                lit(spec.name).alias("table_name"),
                error.alias("reason"),
                to_json(struct("*")).alias("record"),
            )
        )
    run_concurrently(
        spark,
        [
            *writes,
            partial(
                Table(spark, f"{out_dir}/rejected_rows").replace, union_all(rejections)
            ),
        ],
    )
    return union_all(
        _entries(Table(spark, f"{out_dir}/{spec.name}").read(), spec)
        for spec in schema.DIMENSIONS
    )


def restaurant_fact_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append orders, order items, shifts and reviews to the raw tables, and summarize each table after the load.

    A delivery is identified by its files, regardless of how its path is written. Reloading appends only missing rows.
    """
    deliveries = _prepare_deliveries(
        spark, data_dir, out_dir or new_folder(spark, "restaurant"), _LOADED_FACTS
    )

    def load_delivery(delivery: Delivery) -> DataFrame:
        if delivery.missing is not None:
            delivery.store(delivery.missing)
        spec = delivery.spec
        return table_summary(
            delivery.table.read(),
            spec.name.upper(),
            spec.dated_by,
            _LOADED_FACTS[spec.name],
        )

    return union_all(
        run_concurrently(
            spark, [partial(load_delivery, delivery) for delivery in deliveries]
        )
    )


def recent_orders_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    days: int = 30,
    truncate_first: bool = False,
) -> DataFrame:
    """Backfill older orders and order items, append the last `days` days, and report row counts and reused IDs.

    The input is the full history. Rows already in the tables are skipped, regardless of which job or run loaded them.
    Raises ValueError before writing if the tables contain rows absent from the input; set `truncate_first` to
    truncate the tables instead. The report splits the stored rows into older and recent.
    """
    out_dir = out_dir or new_folder(spark, "restaurant")
    names = ["orders", "order_items"]
    for table in (Table(spark, f"{out_dir}/{name}") for name in names):
        if truncate_first and table.exists():
            table.truncate()
    orders, order_items = deliveries = _prepare_deliveries(
        spark, data_dir, out_dir, names, repeats_history=True
    )
    run_concurrently(
        spark, [partial(_check_counts, delivery) for delivery in deliveries]
    )
    recent_ids = materialize(recent_order_ids(orders.rows, as_of, days), "recent-ids")

    def split_by_recency(delivery: Delivery, df: DataFrame) -> list[DataFrame]:
        if delivery is order_items:
            flagged = join_lookup(df, recent_ids, "order_id", "left")
        else:
            flagged = df.withColumn(
                "is_recent", in_last_days("order_date", days, as_of)
            )
        return [
            flagged.filter(condition).drop("is_recent")
            for condition in ("is_recent IS NOT TRUE", "is_recent")
        ]

    pending_loads = [
        (d, *split_by_recency(d, d.missing))
        for d in deliveries
        if d.missing is not None
    ]
    run_concurrently(
        spark,
        [
            partial(delivery.store, older, complete=False)
            for delivery, older, _ in pending_loads
        ],
    )
    for delivery, _, recent in pending_loads:
        delivery.store(recent)
    return union_all(
        append_summary(
            d.spec.name.upper(),
            *split_by_recency(d, d.table.read()),
            d.spec.primary_key,
        )
        for d in deliveries
    )


def _prepare_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str, names: Iterable[str], **options
) -> list[Delivery]:
    """Build one delivery per table, validating all inputs against their declared schemas before any is written."""

    def build_delivery(name: str) -> Delivery:
        path = input_path(data_dir, get_input_name(name))
        table = Table(spark, f"{out_dir}/{name}")
        return Delivery.at(path, table, schema.RAW_TABLES[name], **options)

    return run_concurrently(spark, [partial(build_delivery, name) for name in names])


def _check_counts(delivery: Delivery) -> None:
    """Raise ValueError if the stored and missing row counts do not add up to the input row count."""
    if delivery.table.version().paths:
        missing_count = 0 if delivery.missing is None else delivery.missing.count()
        if delivery.table.read().count() + missing_count != delivery.rows.count():
            raise ValueError(f"{delivery.spec.name} holds other rows than its input")


def _entries(df: DataFrame, spec: TableSpec) -> DataFrame:
    name_column = next(column for column in df.columns if column.endswith("_name"))
    is_active = (
        col("is_active") if "is_active" in df.columns else lit(None).cast("boolean")
    )
    return df.select(
        lit(spec.name).alias("table_name"),
        col(spec.primary_key).alias("row_id"),
        col(name_column).alias("row_name"),
        is_active.alias("is_active"),
    )
