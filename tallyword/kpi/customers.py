"""Customer frequency, distinct count and review metrics. Customers are identified by their raw phone number."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_format,
    datediff,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from tallyword.functions.dates import in_last_months
from tallyword.functions.numbers import mean, money_sum, percentage
from tallyword.kpi.sales import completed

# 2^14 registers: at most 16 KB per sketch, with a standard error below 1%.
_SKETCH_PRECISION = 14


def customer_frequency(orders: DataFrame, min_visits: int = 2) -> DataFrame:
    """Return visit count, lifetime value and lifespan of each restaurant's repeat customers, highest value first."""
    return (
        completed(orders)
        .filter(col("customer_phone").isNotNull())
        .groupBy("customer_phone", "location_id")
        .agg(
            count("*").alias("visit_count"),
            money_sum("total_amount").alias("lifetime_value"),
            mean("total_amount").alias("avg_order_value"),
            F.min("order_date").alias("first_visit"),
            F.max("order_date").alias("last_visit"),
        )
        .filter(col("visit_count") >= min_visits)
        .withColumn("customer_lifespan_days", datediff("last_visit", "first_visit"))
        .orderBy(desc("lifetime_value"), "customer_phone", "location_id")
    )


def review_summary(
    reviews: DataFrame, locations: DataFrame, as_of: date, months: int = 3
) -> DataFrame:
    """Summarize recent ratings and stored sentiment labels per restaurant in `locations`."""

    def count_sentiment(sentiment: str) -> Column:
        return count_if(col("sentiment") == sentiment)

    metrics = (
        reviews.filter(in_last_months("review_date", months, as_of))
        .groupBy("location_id")
        .agg(
            count("*").alias("total_reviews"),
            mean("rating").alias("avg_rating"),
            count_sentiment("Positive").alias("positive_reviews"),
            count_sentiment("Negative").alias("negative_reviews"),
            count_sentiment("Neutral").alias("neutral_reviews"),
        )
        .withColumn(
            "positive_percentage", percentage("positive_reviews", "total_reviews")
        )
    )
    return locations.select("location_id", "location_name").join(metrics, "location_id")


def daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog sketch of customers per restaurant and day."""
    # Phone numbers are hashed first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_phone"), _SKETCH_PRECISION)
    return (
        completed(orders)
        .dropna(subset=["location_id", "order_date", "customer_phone"])
        .groupBy("location_id", "order_date")
        .agg(count("*").alias("order_rows"), sketch.alias("customers"))
    )


def customers_per_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct customers per restaurant, for each month and overall ('all')."""
    return (
        sketches.withColumn(
            "period", explode(array(date_format("order_date", "yyyy-MM"), lit("all")))
        )
        .groupBy("location_id", "period")
        .agg(
            F.sum("order_rows").alias("order_rows"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("unique_customers"),
        )
    )
