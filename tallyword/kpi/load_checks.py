"""Completeness checks for point-of-sale data loads."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from tallyword.functions.dates import consecutive_days, in_last_days
from tallyword.functions.numbers import (
    MONEY_TYPE,
    money_sum,
    zero_if_null,
    rounded_mean,
)
from tallyword.kpi.sales import is_completed


def table_summary(
    df: DataFrame, table_name: str, date_column: str | None, money_column: str | None
) -> DataFrame:
    """Return one row with a table's row count, date range and total amount (null where no column is given)."""
    day = col(date_column) if date_column else lit(None).cast("date")
    amount = col(money_column) if money_column else lit(None).cast(MONEY_TYPE)
    return df.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("row_count"),
        F.min(day).alias("earliest_date"),
        F.max(day).alias("latest_date"),
        money_sum(amount).alias("total_revenue"),
    )


def append_summary(
    table_name: str, existing: DataFrame, appended: DataFrame, key: str
) -> DataFrame:
    """Return one row with a table's row counts before and after an append, and the number of reused ids."""
    flagged_ids = existing.select(key, lit(False).alias("is_new")).union(
        appended.select(key, lit(True))
    )
    id_counts = flagged_ids.groupBy(key).agg(
        count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new")
    )
    return id_counts.agg(
        lit(table_name).alias("table_name"),
        zero_if_null(F.sum("old")).alias("rows_before"),
        zero_if_null(F.sum("new")).alias("rows_added"),
        zero_if_null(F.sum(col("old") + col("new"))).alias("rows_after"),
        count_if(isnotnull(key) & (least("old", "new") > 0)).alias("reused_ids"),
    )


def recent_order_summary(orders: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Compute count, date range and revenue for all, recent and recent completed orders in a single pass."""
    is_recent = in_last_days("order_date", days, as_of)

    def summary_struct(scope: str, condition: Column) -> Column:
        day = when(condition, col("order_date"))
        amount = when(condition, col("total_amount"))
        return struct(
            lit(scope).alias("scope"),
            count_if(condition).alias("total_orders"),
            F.min(day).alias("first_order"),
            F.max(day).alias("last_order"),
            money_sum(amount).alias("total_revenue"),
            rounded_mean(amount).alias("avg_order_value"),
        )

    scopes = array(
        summary_struct("all", lit(True)),
        summary_struct("recent", is_recent),
        summary_struct("recent_completed", is_recent & is_completed()),
    )
    return orders.agg(scopes.alias("scopes")).select(inline("scopes"))


def recent_order_ids(orders: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Return the distinct ids of recent orders of any status, with `is_recent` set to true."""
    recent_orders = orders.filter(in_last_days("order_date", days, as_of))
    return (
        recent_orders.select("order_id").distinct().withColumn("is_recent", lit(True))
    )


def recent_item_coverage(
    orders: DataFrame, lines: DataFrame, as_of: date, days: int = 30
) -> DataFrame:
    """Count order lines and the distinct orders they cover, overall and for recent orders."""

    def coverage_struct(scope: str, condition: Column) -> Column:
        return struct(
            lit(scope).alias("scope"),
            zero_if_null(F.sum(when(condition, col("count")))).alias("line_count"),
            count(when(condition, col("order_id"))).alias("distinct_orders"),
        )

    line_counts = (
        lines.groupBy("order_id")
        .count()
        .join(recent_order_ids(orders, as_of, days), "order_id", "left")
    )
    scopes = array(
        coverage_struct("all", lit(True)), coverage_struct("recent", col("is_recent"))
    )
    return line_counts.agg(scopes.alias("scopes")).select(inline("scopes"))


def location_day_coverage(
    locations: DataFrame,
    orders: DataFrame,
    shifts: DataFrame,
    as_of: date,
    days: int = 30,
) -> DataFrame:
    """Count order and shift rows per active restaurant for each of the `days` days up to `as_of`; 0 marks a gap."""
    keys = ["location_id", "calendar_date"]

    def count_daily_rows(df: DataFrame, date_column: str, alias: str) -> DataFrame:
        recent_df = df.filter(in_last_days(date_column, days - 1, as_of))
        return (
            recent_df.withColumnRenamed(date_column, "calendar_date")
            .groupBy(*keys)
            .agg(count("*").alias(alias))
        )

    return (
        locations.filter("is_active")
        .select(
            "location_id",
            explode(consecutive_days(as_of, days, backward=True)).alias(
                "calendar_date"
            ),
        )
        .join(count_daily_rows(orders, "order_date", "order_rows"), keys, "left")
        .join(count_daily_rows(shifts, "shift_date", "shift_rows"), keys, "left")
        .fillna(0, ["order_rows", "shift_rows"])
    )
