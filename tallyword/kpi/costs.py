"""Food, labor and prime cost relative to revenue, and inventory costs.

Food and prime cost percentages are based on the sum of the order lines. The daily labor percentage is based on order
totals, which include tax and tips.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from tallyword.functions.dates import month_start
from tallyword.functions.numbers import money_sum, zero_if_null, percentage, safe_divide
from tallyword.kpi.sales import completed, daily_revenue


def line_cost() -> Column:
    """Return the cost of goods sold for an order line."""
    return col("quantity") * col("unit_cost")


def line_sums() -> list[Column]:
    """Return the `revenue` and `cogs` (cost of goods sold) aggregates for a group of order lines."""
    return [F.sum("line_total").alias("revenue"), F.sum(line_cost()).alias("cogs")]


def compute_joined_totals(joined: DataFrame) -> DataFrame:
    """Multiply each order id's `line_sums` by its `order_rows` count to reproduce the totals of a row-level join."""
    return joined.select(
        "location_id",
        "month",
        (col("revenue") * col("order_rows")).alias("total_revenue"),
        (col("cogs") * col("order_rows")).alias("total_cogs"),
    )


def aggregate_food_cost(
    partial_totals: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Aggregate partial totals into food cost per restaurant and month."""
    totals = [money_sum(name).alias(name) for name in ("total_revenue", "total_cogs")]
    return (
        partial_totals.groupBy("location_id", "month")
        .agg(*totals, *extra_aggregates)
        .withColumn("food_cost_percentage", percentage("total_cogs", "total_revenue"))
    )


def food_cost_summary(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Compare cost of goods sold with order line revenue per restaurant and month.

    Both sides are pre-aggregated by order id, so a heavily duplicated id causes neither join fan-out nor task skew.
    """
    group_keys = ["order_id", "location_id", month_start("order_date").alias("month")]
    order_counts = (
        completed(orders).groupBy(*group_keys).agg(count("*").alias("order_rows"))
    )
    line_totals = order_lines.groupBy("order_id").agg(*line_sums())
    return aggregate_food_cost(
        compute_joined_totals(order_counts.join(line_totals, "order_id"))
    )


def labor_analysis(orders: DataFrame, shifts: DataFrame) -> DataFrame:
    """Compare labor cost with revenue per restaurant and shift date. The percentage is 0 unless revenue is positive."""
    labor = shifts.groupBy(col("shift_date").alias("date"), "location_id").agg(
        money_sum("labor_cost").alias("total_labor_cost"),
        money_sum("hours_worked").alias("total_hours_worked"),
        count_distinct("employee_id").alias("employees_scheduled"),
    )
    sales = daily_revenue(orders).select(
        col("transaction_date").alias("date"), "location_id", "daily_revenue"
    )
    labor_pct = when(
        col("daily_revenue") > 0, percentage("total_labor_cost", "daily_revenue")
    ).otherwise(0)
    return labor.join(sales, ["date", "location_id"], "left").select(
        "date",
        "location_id",
        "total_labor_cost",
        "total_hours_worked",
        zero_if_null("daily_revenue").alias("daily_revenue"),
        labor_pct.alias("labor_cost_percentage"),
        "employees_scheduled",
    )


def prime_cost(
    orders: DataFrame, order_lines: DataFrame, shifts: DataFrame
) -> DataFrame:
    """Compute food plus labor cost per restaurant and month. Without shifts, labor and prime cost are null, not 0."""
    labor = shifts.groupBy("location_id", month_start("shift_date").alias("month")).agg(
        money_sum("labor_cost").alias("labor_cost")
    )
    total_prime_cost = col("total_cogs") + col("labor_cost")
    return (
        food_cost_summary(orders, order_lines)
        .join(labor, ["location_id", "month"], "left")
        .select(
            "location_id",
            "month",
            "total_revenue",
            col("total_cogs").alias("food_cost"),
            "food_cost_percentage",
            "labor_cost",
            percentage("labor_cost", "total_revenue").alias("labor_cost_percentage"),
            total_prime_cost.alias("prime_cost"),
            percentage(total_prime_cost, "total_revenue").alias(
                "prime_cost_percentage"
            ),
        )
    )


def filter_purchases(transactions: DataFrame) -> DataFrame:
    """Filter inventory transactions to purchases and add a `month` column."""
    return transactions.filter(col("transaction_type") == "Purchase").withColumn(
        "month", month_start("transaction_date")
    )


def inventory_costs(transactions: DataFrame, inventory_items: DataFrame) -> DataFrame:
    """Aggregate purchases of known items per restaurant, month and category. Mean unit cost isn't quantity-weighted."""
    categories = inventory_items.select(
        "inventory_item_id", col("category").alias("inventory_category")
    )
    item_totals = (
        filter_purchases(transactions)
        .groupBy("location_id", "month", "inventory_item_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("total_cost", "quantity", "unit_cost")
            ),
            count("unit_cost").alias("priced"),
        )
    )
    return (
        item_totals.join(categories, "inventory_item_id")
        .groupBy("location_id", "month", "inventory_category")
        .agg(
            money_sum("total_cost").alias("total_cost"),
            money_sum("quantity").alias("total_quantity"),
            safe_divide(F.sum("unit_cost"), F.sum("priced")).alias("avg_unit_cost"),
        )
    )
