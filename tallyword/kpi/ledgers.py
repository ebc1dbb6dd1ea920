"""Reconciliation of order revenue against line revenue, and the daily stock ledger."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tallyword.functions.dates import month_start
from tallyword.functions.numbers import MONEY_TYPE, zero_if_null
from tallyword.kpi.sales import completed

# Maps each stock movement type to the output column that holds its total.
MOVEMENT_COLUMNS = {
    "Purchase": "purchased",
    "Usage": "used",
    "Waste": "wasted",
    "Adjustment": "adjusted",
}


def revenue_reconciliation(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile order totals with line totals per restaurant and month. Null amounts count as 0.

    order_revenue is line_revenue plus four components: unlined_amount (subtotals of orders without lines), line_gap
    (the other subtotals minus their line totals), net_charges (tax and tips minus discounts) and total_gap (totals
    minus subtotals and charges). Lines are pre-aggregated by order id, so duplicate ids cause no join fan-out.
    """
    subtotal = zero_if_null("subtotal")
    total = zero_if_null("total_amount")
    charges = (
        zero_if_null("tax_amount")
        + zero_if_null("tip_amount")
        - zero_if_null("discount_amount")
    )
    # Pre-aggregate orders on the reconciliation columns so that duplicates do not skew the join.
    order_totals = (
        completed(orders)
        .groupBy(
            "order_id",
            "location_id",
            month_start("order_date").alias("month"),
            subtotal.alias("goods"),
        )
        .agg(
            count("*").alias("orders"),
            count_if(total != subtotal + charges).alias("wrong_totals"),
            F.sum(total).alias("totals"),
            F.sum(charges).alias("charges"),
        )
    )
    line_total = zero_if_null("line_total")
    aggregated_lines = lines.groupBy("order_id").agg(
        F.sum(line_total).alias("lined"),
        F.sum(when(col("is_voided"), line_total)).alias("voided"),
    )

    order_count = col("orders")
    line_sum = col("lined")
    order_subtotal = col("goods")
    amounts = {
        "order_revenue": col("totals"),
        "line_revenue": order_count * line_sum,
        "voided_amount": order_count * col("voided"),
        "net_charges": col("charges"),
        "unlined_amount": when(line_sum.isNull(), order_count * order_subtotal),
        "line_gap": order_count * (order_subtotal - line_sum),
        "total_gap": col("totals") - order_count * order_subtotal - col("charges"),
    }
    return (
        order_totals.join(aggregated_lines, "order_id", "left")
        .groupBy("location_id", "month")
        .agg(
            F.sum(order_count).alias("order_count"),
            F.sum(
                when(line_sum == order_subtotal, col("wrong_totals")).otherwise(
                    order_count
                )
            ).alias("mismatched_orders"),
            *(
                _money_sum_or_zero(amount).alias(name)
                for name, amount in amounts.items()
            ),
        )
    )


def stock_ledger(transactions: DataFrame) -> DataFrame:
    """Return opening stock, movements and closing stock for each restaurant, item and day with a movement.

    Stock starts at 0 and may go negative. Movements are pre-aggregated by day, so each window partition of the
    running total has at most one row per day.
    """
    keys = ["location_id", "inventory_item_id", "transaction_date"]

    def sum_for_type(movement_type: str, column: str) -> Column:
        return _money_sum_or_zero(
            when(col("transaction_type") == movement_type, col(column))
        )

    daily_movements = (
        transactions.dropna(subset=keys)
        .filter(col("transaction_type").isin(*MOVEMENT_COLUMNS))
        .groupBy(keys)
        .agg(
            *(
                sum_for_type(movement_type, "quantity").alias(name)
                for movement_type, name in MOVEMENT_COLUMNS.items()
            ),
            sum_for_type("Waste", "total_cost").alias("waste_cost"),
        )
    )
    net_change = col("purchased") + col("adjusted") - col("used") - col("wasted")
    closing_quantity = F.sum(net_change).over(
        Window.partitionBy(keys[:2]).orderBy("transaction_date")
    )
    return daily_movements.select(
        *keys,
        (closing_quantity - net_change).alias("opening_quantity"),
        *MOVEMENT_COLUMNS.values(),
        closing_quantity.alias("closing_quantity"),
        "waste_cost",
    )


def _money_sum_or_zero(amount: Column) -> Column:
    return zero_if_null(F.sum(amount)).cast(MONEY_TYPE)
