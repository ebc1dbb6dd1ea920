"""Post-load data quality checks for completeness and schema constraints."""

from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyword.kpi import ledgers, load_checks, trends
from tallyword.operators.audits import KeyCheck, audit_keys, audit_values
from tallyword.operators.joins import union_all
from tallyword.plans.restaurant import DEFAULT_AS_OF
from tallyword.sources.restaurant import get_input_name, read_restaurant
from tallyword.sources.restaurant_schema import DIMENSIONS, FACTS
from tallyword.sources.spec import TableSpec


def recent_order_summary(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the count, date range and revenue of all orders, recent (last 30 days) orders and recent completed ones."""
    return load_checks.recent_order_summary(
        read_restaurant(spark, data_dir, "orders"), as_of
    )


def revenue_by_location(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank restaurants by loaded revenue, overall and for the last 30 days."""
    return trends.revenue_by_location(read_restaurant(spark, data_dir, "orders"), as_of)


def recent_item_coverage(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count order items and the orders they belong to, overall and for the last 30 days."""
    read = partial(read_restaurant, spark, data_dir)
    return load_checks.recent_item_coverage(read("orders"), read("order_items"), as_of)


def location_day_coverage(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return a 30-day date spine per active restaurant, with 0 for days without orders or shifts."""
    read = partial(read_restaurant, spark, data_dir)
    return load_checks.location_day_coverage(
        read("locations"), read("orders"), read("employee_schedules"), as_of
    )


def declared_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate primary keys in fact tables, and orphaned foreign keys whose parent table is in the input."""
    read = cache(partial(read_restaurant, spark, data_dir))
    input_specs = {spec.name: spec for spec in (*FACTS, *DIMENSIONS)}
    primary_key_checks = [
        KeyCheck(get_input_name(spec.name), spec.primary_key) for spec in FACTS
    ]
    foreign_key_checks = [
        KeyCheck(
            get_input_name(spec.name),
            column,
            read(parent).select(input_specs[parent].primary_key),
        )
        for spec in input_specs.values()
        for column, parent in spec.parents.items()
        if parent in input_specs
    ]
    tables = {
        get_input_name(spec.name): read(spec.name) for spec in input_specs.values()
    }
    return audit_keys(tables, primary_key_checks + foreign_key_checks)


def domain_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report statuses, types and sentiments outside their allowed values.

    The views either drop these rows or group them separately.
    """

    def audit_table(spec: TableSpec) -> DataFrame:
        invalid_values = audit_values(
            read_restaurant(spark, data_dir, spec.name), spec.allowed_values
        )
        return invalid_values.select(
            lit(get_input_name(spec.name)).alias("table_name"), "*"
        )

    return union_all(audit_table(spec) for spec in FACTS if spec.allowed_values)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the views' two revenue measures, order totals and line totals, by restaurant and month."""
    read = partial(read_restaurant, spark, data_dir)
    return ledgers.revenue_reconciliation(read("orders"), read("order_items"))


def inventory_stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily running stock balance per restaurant and item from purchases, usage, waste and adjustments."""
    return ledgers.stock_ledger(
        read_restaurant(spark, data_dir, "inventory_transactions")
    )
