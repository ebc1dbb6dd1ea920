"""Performance comparisons across restaurants and sales trends over time."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    expr,
    lag,
    lit,
    when,
)

from tallyword.functions.dates import in_last_days, in_last_months, month_start
from tallyword.functions.numbers import (
    mean,
    money_sum,
    percentage,
    safe_divide,
    rounded_mean,
)
from tallyword.kpi.sales import completed


def days_open(as_of: date) -> Column:
    """Return the number of days since a location opened; negative if it has not opened yet."""
    return datediff(lit(as_of), "opened_date").alias("days_open")


def location_performance(
    orders: DataFrame, locations: DataFrame, as_of: date, months: int = 1
) -> DataFrame:
    """Return recent order count, revenue per trading day and distinct customers per restaurant in `locations`."""
    metrics = (
        completed(orders)
        .filter(in_last_months("order_date", months, as_of))
        .groupBy("location_id")
        .agg(
            count_distinct("order_id").alias("total_orders"),
            money_sum("total_amount").alias("total_revenue"),
            mean("total_amount").alias("avg_order_value"),
            safe_divide(F.sum("total_amount"), count_distinct("order_date")).alias(
                "avg_daily_revenue"
            ),
            count_distinct("customer_phone").alias("unique_customers"),
        )
    )
    return locations.join(metrics, "location_id").select(
        "location_id",
        "location_name",
        "city",
        "state",
        *metrics.drop("location_id").columns,
        days_open(as_of),
    )


def monthly_trends(orders: DataFrame) -> DataFrame:
    """Return order count, revenue and revenue per trading day for each restaurant and month."""
    return _monthly_sales(orders).orderBy(
        asc_nulls_last("location_id"), asc_nulls_last("month")
    )


def same_store_sales_growth(orders: DataFrame) -> DataFrame:
    """Compute month-over-month growth per restaurant; null if the previous calendar month had no sales."""
    window = Window.partitionBy("location_id").orderBy("month")
    has_previous_month = col("location_id").isNotNull() & (
        lag("month").over(window) == add_months("month", -1)
    )

    def lag_one_month(column: str) -> Column:
        return when(has_previous_month, lag(column).over(window))

    previous_revenue = lag_one_month("total_revenue")
    return (
        _monthly_sales(orders)
        .select(
            "location_id",
            "month",
            col("total_revenue").alias("current_revenue"),
            previous_revenue.alias("previous_month_revenue"),
            percentage(col("total_revenue") - previous_revenue, previous_revenue).alias(
                "mom_growth_percentage"
            ),
            col("total_orders").alias("current_orders"),
            lag_one_month("total_orders").alias("previous_orders"),
        )
        .orderBy(asc_nulls_last("location_id"), desc("month"))
    )


def revenue_by_location(orders: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Rank restaurants by revenue, all-time and over the last `days` days. Only all-time rows have avg_order_value."""
    periods = when(
        in_last_days("order_date", days, as_of), lit(["all", f"last_{days}_days"])
    )
    return (
        completed(orders)
        .withColumn("period", explode(periods.otherwise(lit(["all"]))))
        .groupBy("period", "location_id")
        .agg(
            count("*").alias("num_orders"),
            money_sum("total_amount").alias("total_revenue"),
            when(col("period") == "all", rounded_mean("total_amount")).alias(
                "avg_order_value"
            ),
        )
        .orderBy("period", desc("total_revenue"), "location_id")
    )


def _monthly_sales(orders: DataFrame) -> DataFrame:
    # Count trading days with a day-of-month bitmask to avoid a second distinct aggregate, which would triple the rows.
    trading_days = bit_count(bit_or(expr("shiftleft(1L, day(order_date))")))
    return (
        completed(orders)
        .groupBy("location_id", month_start("order_date").alias("month"))
        .agg(
            count_distinct("order_id").alias("total_orders"),
            money_sum("total_amount").alias("total_revenue"),
            mean("total_amount").alias("avg_order_value"),
            safe_divide(F.sum("total_amount"), trading_days).alias("avg_daily_revenue"),
        )
    )
