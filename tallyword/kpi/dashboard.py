"""The month-to-date scorecard."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from tallyword.functions.dates import in_month, since_month_start
from tallyword.functions.numbers import mean, money_sum, zero_if_null
from tallyword.kpi.costs import labor_analysis, prime_cost
from tallyword.kpi.customers import review_summary
from tallyword.kpi.sales import completed
from tallyword.kpi.trends import days_open
from tallyword.operators.joins import narrowed_to

_METRICS = (
    "mtd_revenue",
    "mtd_orders",
    "avg_order_value",
    "food_cost_pct",
    "labor_cost_pct",
    "prime_cost_pct",
    "unique_customers",
    "avg_rating",
    "positive_review_pct",
)


def executive_dashboard(
    locations: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    shifts: DataFrame,
    reviews: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return one row of KPIs per active restaurant. Missing or undefined metrics default to 0.

    labor_cost_pct is the mean of the daily percentages, so food and labor need not add up to prime cost. Every input
    is filtered to its period at the scan and aggregated to one row per restaurant before the final joins.
    """
    mtd_orders = orders.filter(since_month_start("order_date", as_of))
    sales = (
        completed(mtd_orders)
        .groupBy("location_id")
        .agg(
            money_sum("total_amount").alias("mtd_revenue"),
            count_distinct("order_id").alias("mtd_orders"),
            mean("total_amount").alias("avg_order_value"),
            count_distinct("customer_phone").alias("unique_customers"),
        )
    )
    month_orders = completed(orders).filter(in_month("order_date", as_of))
    month_lines = narrowed_to(lines, month_orders, "order_id")
    costs = prime_cost(
        month_orders, month_lines, shifts.filter(in_month("shift_date", as_of))
    ).select(
        "location_id",
        col("food_cost_percentage").alias("food_cost_pct"),
        col("prime_cost_percentage").alias("prime_cost_pct"),
    )
    labor = (
        labor_analysis(
            mtd_orders, shifts.filter(since_month_start("shift_date", as_of))
        )
        .groupBy("location_id")
        .agg(mean("labor_cost_percentage").alias("labor_cost_pct"))
    )
    review_metrics = review_summary(reviews, locations, as_of).select(
        "location_id",
        "avg_rating",
        col("positive_percentage").alias("positive_review_pct"),
    )

    scorecard = locations.filter("is_active")
    for metrics in (sales, costs, labor, review_metrics):
        scorecard = scorecard.join(metrics, "location_id", "left")
    return scorecard.select(
        "location_id",
        "location_name",
        "city",
        *(zero_if_null(name).alias(name) for name in _METRICS),
        days_open(as_of)
    )
