"""Revenue by day, hour, weekday, order type, payment type and table, and revenue lost to cancellations and refunds."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    when,
)

from tallyword.functions.dates import (
    day_of_week,
    hour_of,
    in_last_days,
    in_last_months,
    month_start,
)
from tallyword.functions.numbers import mean, money_sum, percentage, rounded_mean


def is_completed() -> Column:
    """Return a predicate for completed orders, the only ones that count as revenue."""
    return col("status") == "Completed"


def completed(orders: DataFrame) -> DataFrame:
    """Filter to completed orders, the only ones that count as revenue."""
    return orders.filter(is_completed())


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Return revenue, distinct orders, tips and discounts per restaurant and day."""
    return daily_totals(completed(orders), num_orders=count_distinct("order_id"))


def daily_totals(orders: DataFrame, num_orders: Column) -> DataFrame:
    """Compute the `daily_revenue` metrics without filtering. Streaming and batch pass different `num_orders` counts."""
    return orders.groupBy(
        "location_id", col("order_date").alias("transaction_date")
    ).agg(
        num_orders.alias("num_orders"),
        money_sum("total_amount").alias("daily_revenue"),
        mean("total_amount").alias("avg_order_value"),
        money_sum("tip_amount").alias("total_tips"),
        money_sum("discount_amount").alias("total_discounts"),
    )


def peak_hours(orders: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Return recent order count and revenue per hour of day and restaurant, for shift planning."""
    return (
        completed(orders)
        .filter(in_last_days("order_date", days, as_of))
        .groupBy(hour_of("order_time").alias("hour_of_day"), "location_id")
        .agg(
            count("*").alias("order_count"),
            money_sum("total_amount").alias("hourly_revenue"),
            mean("total_amount").alias("avg_order_value"),
        )
        .orderBy(asc_nulls_last("hour_of_day"), "location_id")
    )


def day_of_week_performance(
    orders: DataFrame, as_of: date, days: int = 90
) -> DataFrame:
    """Return recent order count and revenue per weekday (0 is Sunday) and restaurant."""
    return (
        completed(orders)
        .filter(in_last_days("order_date", days, as_of))
        .groupBy(day_of_week("order_date").alias("day_of_week"), "location_id")
        .agg(
            date_format(F.max("order_date"), "EEEE").alias("day_name"),
            count("*").alias("order_count"),
            money_sum("total_amount").alias("total_revenue"),
            mean("total_amount").alias("avg_order_value"),
        )
        .select(
            "day_of_week",
            "day_name",
            "location_id",
            "order_count",
            "total_revenue",
            "avg_order_value",
        )
        .orderBy("day_of_week", "location_id")
    )


def order_type_mix(orders: DataFrame, as_of: date, months: int = 1) -> DataFrame:
    """Break down each restaurant's recent orders by type: dine-in, takeout, delivery and catering."""
    location_order_count = F.sum("order_count").over(Window.partitionBy("location_id"))
    return (
        completed(orders)
        .filter(in_last_months("order_date", months, as_of))
        .groupBy("location_id", "order_type")
        .agg(
            count("*").alias("order_count"),
            money_sum("total_amount").alias("total_revenue"),
            rounded_mean("total_amount").alias("avg_order_value"),
        )
        .withColumn(
            "percentage_of_orders", percentage("order_count", location_order_count)
        )
    )


def payment_methods(
    orders: DataFrame, payment_types: DataFrame, as_of: date, months: int = 1
) -> DataFrame:
    """Return count, amount and share of recent orders per payment type in `payment_types`."""
    metrics = (
        completed(orders)
        .filter(in_last_months("order_date", months, as_of))
        .groupBy("payment_type_id")
        .agg(
            count("*").alias("transaction_count"),
            money_sum("total_amount").alias("total_amount"),
            mean("total_amount").alias("avg_transaction_value"),
        )
    )
    enriched = payment_types.select("payment_type_id", "payment_type_name").join(
        metrics, "payment_type_id"
    )
    # The unpartitioned window is safe because there is only one row per payment type.
    total_transactions = F.sum("transaction_count").over(Window.partitionBy())
    return enriched.withColumn(
        "percentage_of_transactions",
        percentage("transaction_count", total_transactions),
    )


def table_turnover(orders: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Return the usage count and average order value per dining table for each recent day."""
    is_table_order = (col("order_type") == "Dine-in") & col("table_number").isNotNull()
    return (
        completed(orders)
        .filter(is_table_order & in_last_days("order_date", days, as_of))
        .groupBy("location_id", "table_number", col("order_date").alias("date"))
        .agg(
            count("*").alias("times_used"),
            mean("total_amount").alias("avg_revenue_per_use"),
        )
    )


def cancelled_orders(orders: DataFrame) -> DataFrame:
    """Summarize cancelled and refunded orders per restaurant and month. The rate is null if either key is null."""
    is_cancelled_or_refunded = col("status").isin("Cancelled", "Refunded")
    has_group_keys = col("location_id").isNotNull() & col("month").isNotNull()
    return (
        orders.groupBy("location_id", month_start("order_date").alias("month"))
        .agg(
            count_if(is_cancelled_or_refunded).alias("cancelled_count"),
            money_sum(when(is_cancelled_or_refunded, col("total_amount"))).alias(
                "potential_revenue_lost"
            ),
            count("*").alias("all_orders"),
        )
        .filter(col("cancelled_count") > 0)
        .withColumn(
            "cancellation_rate",
            when(has_group_keys, percentage("cancelled_count", "all_orders")),
        )
        .drop("all_orders")
    )
