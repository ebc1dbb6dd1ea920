"""Approximate distinct customer counts per restaurant."""

from pyspark.sql import DataFrame, SparkSession

from tallyword.kpi.customers import customers_per_period, daily_customer_sketches
from tallyword.sources.restaurant import read_restaurant
from tallyword.sources.table import Table
from tallyword.sources.workspace import new_folder


def unique_customers_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily customer sketches per restaurant and merge them to estimate monthly and all-time distinct counts."""
    sketches = Table(
        spark, f"{out_dir or new_folder(spark, 'customers')}/daily_customers"
    )
    return customers_per_period(
        sketches.replace(
            daily_customer_sketches(read_restaurant(spark, data_dir, "orders"))
        )
    )
