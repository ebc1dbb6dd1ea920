"""The twenty analytics views. `data_dir` holds either the input tables or the raw tables loaded from them."""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tallyword.kpi import costs, customers, dashboard, menu, sales, trends
from tallyword.operators.joins import union_all
from tallyword.operators.partitioning import run_concurrently
from tallyword.plans.restaurant import DEFAULT_AS_OF
from tallyword.sources.restaurant import read_restaurant

_ORDERS_AND_MENU = ("orders", "order_items", "menu_items", "categories")


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_restaurant(spark, data_dir, name) for name in names]


def _read_recent_tables(
    spark: SparkSession, data_dir: str, as_of: date, months: int, *names: str
) -> list[DataFrame]:
    """Tables for a view that looks back `months` months at most. Earlier stored months are not opened."""
    return [
        read_restaurant(spark, data_dir, name, as_of - timedelta(days=31 * months))
        for name in names
    ]


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, order count, tips and discounts per restaurant and day."""
    return sales.daily_revenue(read_restaurant(spark, data_dir, "orders"))


def food_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the goods cost against what the lines brought in, per restaurant and month."""
    return costs.food_cost_summary(*_tables(spark, data_dir, "orders", "order_items"))


def top_items(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Last month's dishes by revenue, with units, cost and gross profit."""
    return menu.top_items(
        *_read_recent_tables(spark, data_dir, as_of, 1, *_ORDERS_AND_MENU), as_of
    )


def slow_moving_items(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Candidates to drop from the menu: under ten units sold in three months."""
    return menu.slow_moving_items(
        *_read_recent_tables(spark, data_dir, as_of, 3, *_ORDERS_AND_MENU), as_of
    )


def peak_hours(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """When each restaurant was busy in the last 30 days, by hour."""
    return sales.peak_hours(
        *_read_recent_tables(spark, data_dir, as_of, 1, "orders"), as_of
    )


def day_of_week_performance(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """When each restaurant was busy in the last 90 days, by weekday."""
    return sales.day_of_week_performance(
        *_read_recent_tables(spark, data_dir, as_of, 3, "orders"), as_of
    )


def labor_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's wages, hours and head count beside that day's revenue, per restaurant."""
    return costs.labor_analysis(
        *_tables(spark, data_dir, "orders", "employee_schedules")
    )


def prime_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of a restaurant's monthly line revenue goes to food and labor together."""
    return costs.prime_cost(
        *_tables(spark, data_dir, "orders", "order_items", "employee_schedules")
    )


def order_type_mix(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Last month's shares of dine-in, takeout, delivery and catering, per restaurant."""
    return sales.order_type_mix(
        *_read_recent_tables(spark, data_dir, as_of, 1, "orders"), as_of
    )


def customer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each restaurant's returning customers, with their visits and what they have spent."""
    return customers.customer_frequency(read_restaurant(spark, data_dir, "orders"))


def location_performance(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Restaurants side by side for the last month: orders, revenue per trading day and customers."""
    return trends.location_performance(
        *_read_recent_tables(spark, data_dir, as_of, 1, "orders", "locations"), as_of
    )


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each restaurant's orders and revenue, month by month."""
    return trends.monthly_trends(read_restaurant(spark, data_dir, "orders"))


def same_store_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue growth per restaurant."""
    return trends.same_store_sales_growth(read_restaurant(spark, data_dir, "orders"))


def category_performance(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Last month's menu categories by revenue, with profit and margin."""
    return menu.category_performance(
        *_read_recent_tables(spark, data_dir, as_of, 1, *_ORDERS_AND_MENU), as_of
    )


def payment_methods(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """How last month's orders were paid."""
    return sales.payment_methods(
        *_read_recent_tables(spark, data_dir, as_of, 1, "orders", "payment_types"),
        as_of,
    )


def review_summary(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Three months of ratings and sentiment labels per restaurant."""
    return customers.review_summary(
        *_read_recent_tables(
            spark, data_dir, as_of, 3, "customer_reviews", "locations"
        ),
        as_of,
    )


def table_turnover(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Sittings and mean bill per dining table and day, for the last 30 days."""
    return sales.table_turnover(
        *_read_recent_tables(spark, data_dir, as_of, 1, "orders"), as_of
    )


def cancelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What cancellations and refunds cost each restaurant per month."""
    return sales.cancelled_orders(read_restaurant(spark, data_dir, "orders"))


def inventory_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each restaurant bought per month, by inventory category."""
    return costs.inventory_costs(
        *_tables(spark, data_dir, "inventory_transactions", "inventory_items")
    )


def executive_dashboard(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """The month-to-date scorecard of every active restaurant: revenue, costs, customers and reviews."""
    names = (
        "locations",
        "orders",
        "order_items",
        "employee_schedules",
        "customer_reviews",
    )
    return dashboard.executive_dashboard(
        *_read_recent_tables(spark, data_dir, as_of, 3, *names), as_of
    )


ALL_TIME_VIEWS = (
    daily_revenue,
    food_cost_summary,
    labor_analysis,
    prime_cost,
    customer_frequency,
    monthly_trends,
    same_store_sales_growth,
    cancelled_orders,
    inventory_costs,
)
AS_OF_VIEWS = (
    top_items,
    slow_moving_items,
    peak_hours,
    day_of_week_performance,
    order_type_mix,
    location_performance,
    category_performance,
    payment_methods,
    review_summary,
    table_turnover,
    executive_dashboard,
)


def publish_views(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> list[str]:
    """Create or replace all views in this session, for use from SQL, and return their names."""

    def publish(view: Callable[..., DataFrame], *period: date) -> str:
        view(spark, data_dir, *period).createOrReplaceTempView(view.__name__)
        return view.__name__

    all_time = [partial(publish, view) for view in ALL_TIME_VIEWS]
    return run_concurrently(
        spark, all_time + [partial(publish, view, as_of) for view in AS_OF_VIEWS]
    )


def analytics_views_publish(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Publish all views, check that the catalog lists them, and count the rows that each one gives."""
    names = publish_views(spark, data_dir, as_of)
    listed = {view.viewName for view in spark.sql("SHOW VIEWS").collect()}
    if unlisted := set(names) - listed:
        raise RuntimeError(f"views were not published: {sorted(unlisted)}")
    return union_all(
        spark.table(name).agg(
            lit(name).alias("view_name"), count("*").alias("row_count")
        )
        for name in names
    )
