"""Sales performance by menu item and category. Voided lines are included."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, desc

from tallyword.functions.dates import in_last_months
from tallyword.functions.numbers import MONEY_TYPE, percentage, safe_divide
from tallyword.kpi.costs import line_sums
from tallyword.kpi.sales import completed
from tallyword.operators.joins import narrowed_to


def top_items(
    orders: DataFrame,
    lines: DataFrame,
    menu_items: DataFrame,
    categories: DataFrame,
    as_of: date,
    months: int = 1,
) -> DataFrame:
    """Return recent units, revenue, cost and gross profit by order-line item name, highest revenue first."""
    metrics = (
        _aggregate_sold_lines(orders, lines, menu_items, as_of, months)
        .groupBy("item_name", "category_id")
        .agg(
            _units().alias("total_sold"),
            _revenue().alias("total_revenue"),
            _cost().alias("total_cost"),
            (_revenue() - _cost()).alias("gross_profit"),
            safe_divide(_weighted_sum("prices"), _weighted_sum("priced_lines")).alias(
                "avg_price"
            ),
            count_distinct("order_id").alias("num_orders"),
        )
    )
    return _with_category_names(metrics, categories).orderBy(
        desc("total_revenue"), "item_name", "category_id"
    )


def slow_moving_items(
    orders: DataFrame,
    lines: DataFrame,
    menu_items: DataFrame,
    categories: DataFrame,
    as_of: date,
    months: int = 3,
    units_threshold: int = 10,
) -> DataFrame:
    """Return recently sold items with fewer than `units_threshold` units sold, lowest volume first."""
    metrics = (
        _aggregate_sold_lines(orders, lines, menu_items, as_of, months)
        .groupBy("item_name", "category_id")
        .agg(
            _units().alias("total_sold"),
            _revenue().alias("total_revenue"),
            count_distinct("order_id").alias("num_orders"),
            datediff(F.max("last_date"), F.min("first_date")).alias("days_active"),
        )
        .filter(col("total_sold") < units_threshold)
    )
    return _with_category_names(metrics, categories).orderBy(
        "total_sold", "item_name", "category_id"
    )


def category_performance(
    orders: DataFrame,
    lines: DataFrame,
    menu_items: DataFrame,
    categories: DataFrame,
    as_of: date,
    months: int = 1,
) -> DataFrame:
    """Return recent units, revenue, profit and margin per menu category, excluding lines with no matching category."""
    metrics = (
        _aggregate_sold_lines(orders, lines, menu_items, as_of, months)
        .groupBy("category_id")
        .agg(
            count_distinct("order_id").alias("orders_with_category"),
            _units().alias("total_items_sold"),
            _revenue().alias("total_revenue"),
            _cost().alias("total_cost"),
            (_revenue() - _cost()).alias("gross_profit"),
        )
        .withColumn(
            "profit_margin_percentage", percentage("gross_profit", "total_revenue")
        )
    )
    enriched = metrics.join(categories, "category_id").select(
        "category_name", *metrics.columns
    )
    return enriched.orderBy(desc("total_revenue"), "category_id")


def _aggregate_sold_lines(
    orders: DataFrame, lines: DataFrame, menu_items: DataFrame, as_of: date, months: int
) -> DataFrame:
    """Aggregate the lines of recent completed orders by order id and item, and add the item's category_id.

    A line counts once for every order row with its order id; that multiplier is returned as `order_rows`. Both sides
    are aggregated before the join, so a heavily duplicated id causes neither fan-out nor skew.
    """
    recent_orders = completed(orders).filter(
        in_last_months("order_date", months, as_of)
    )
    order_stats = recent_orders.groupBy("order_id").agg(
        count("*").alias("order_rows"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    aggregated_lines = (
        narrowed_to(lines, recent_orders, "order_id")
        .groupBy("order_id", "item_id", "item_name")
        .agg(
            *line_sums(),
            F.sum("quantity").alias("units"),
            F.sum("unit_price").alias("prices"),
            count("unit_price").alias("priced_lines"),
        )
    )
    return aggregated_lines.join(order_stats, "order_id").join(
        menu_items.select("item_id", "category_id"), "item_id", "left"
    )


def _with_category_names(metrics: DataFrame, categories: DataFrame) -> DataFrame:
    keys = ["item_name", "category_id"]
    return metrics.join(categories, "category_id", "left").select(
        *keys, "category_name", *metrics.drop(*keys).columns
    )


def _weighted_sum(name: str) -> Column:
    return F.sum(col(name) * col("order_rows"))


def _units() -> Column:
    return _weighted_sum("units")


def _revenue() -> Column:
    return _weighted_sum("revenue").cast(MONEY_TYPE)


def _cost() -> Column:
    return _weighted_sum("cogs").cast(MONEY_TYPE)
