"""Generate reproducible IDs, samples and random columns from POS data for audits, experiments and load tests."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, concat, desc, lit, when

from tallyword.functions.dates import is_weekday, time_from_parts, timestamp_from_parts
from tallyword.functions.draws import DEFAULT_SEED, KeyedRandom
from tallyword.operators import sampling
from tallyword.operators.numbering import format_id, number_in_order
from tallyword.sources.restaurant import read_restaurant

# Sampling probabilities for each order type and status.
ORDER_TYPE_CHANCES = {"Delivery": 0.2, "Takeout": 0.3, "Dine-in": 0.5}
STATUS_CHANCES = {"Completed": 0.97, "Cancelled": 0.03}

# Weights of the best-selling dishes, in rank order. A dish's inclusion probability per order is 2 * weight percent.
DISH_WEIGHTS = (10, 8, 8, 8, 7, 6, 6, 6, 5, 5, 5, 5, 4, 3)


def sequential_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign order rows sequential IDs from ORD00000001 by date and restaurant. Unlike source IDs, these are unique."""
    columns = ["order_date", "location_id", "order_number", "order_id"]
    orders = read_restaurant(spark, data_dir, "orders").select(*columns)
    numbered = number_in_order(
        orders, [asc_nulls_last(column) for column in columns], "number"
    )
    return numbered.select(
        format_id("ORD", "number", digits=8).alias("new_order_id"), *columns
    )


def sample_per_group(
    spark: SparkSession, data_dir: str, size: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to `size` items per order for spot checks."""
    order_items = read_restaurant(spark, data_dir, "order_items").select(
        "order_id", "order_item_id", "item_id"
    )
    sampled = sampling.sample_per_group(
        order_items.dropna(subset=["order_id"]), ["order_id"], size, "pick_rank", seed
    )
    return sampled.select("order_id", "pick_rank", "order_item_id", "item_id")


def hash_sample(
    spark: SparkSession, data_dir: str, rate: float = 0.3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a fraction of the reviews by key hash, so that sample membership is stable as the table grows."""
    keys = ["review_id", "location_id", "review_date"]
    reviews = read_restaurant(spark, data_dir, "customer_reviews").select(
        *keys, "rating"
    )
    return sampling.sample_by_key(reviews, keys, rate, seed)


def weekend_shift_sample(
    spark: SparkSession,
    data_dir: str,
    weekend_rate: float = 0.6,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Keep all weekday shifts, and sample weekend shifts and those with a null date at `weekend_rate`."""
    shifts = read_restaurant(spark, data_dir, "employee_schedules")
    rate = when(is_weekday("shift_date"), 1.0).otherwise(weekend_rate)
    sampled = sampling.sample_by_key(shifts, ["schedule_id", "shift_date"], rate, seed)
    return sampled.select("schedule_id", "employee_id", "location_id", "shift_date")


def weighted_choice(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each order ID an order type and a status, sampled independently with fixed probabilities."""
    rng = KeyedRandom(["order_id"], seed)
    order_ids = read_restaurant(spark, data_dir, "orders").select("order_id").distinct()
    return order_ids.withColumns(
        {
            "drawn_type": rng.choice("type", ORDER_TYPE_CHANCES),
            "drawn_status": rng.choice("status", STATUS_CHANCES),
        }
    )


def uniform_columns(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a uniformly distributed table number, amount and time within opening hours per order ID and date."""
    keys = ["order_id", "order_date"]
    rng = KeyedRandom(keys, seed)
    time = time_from_parts(rng.integer("hour", 11, 22), rng.integer("minute", 0, 59))
    return (
        read_restaurant(spark, data_dir, "orders")
        .select(*keys)
        .distinct()
        .select(
            *keys,
            rng.integer("table", 1, 20).cast("int").alias("drawn_table"),
            rng.amount("amount", Decimal("10.00"), Decimal("49.99")).alias(
                "drawn_amount"
            ),
            time.alias("drawn_time"),
            timestamp_from_parts("order_date", time).alias("drawn_timestamp"),
        )
    )


def weighted_child_sample(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[int] = DISH_WEIGHTS,
    limit: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate up to `limit` order items per order ID, sampled from the best-selling dishes according to `weights`."""
    items = read_restaurant(spark, data_dir, "order_items").dropna(subset=["item_id"])
    best_sellers = (
        items.groupBy("item_id")
        .count()
        .orderBy(desc("count"), "item_id")
        .limit(len(weights))
        .collect()
    )
    probabilities = {
        dish.item_id: 2 * weight / 100 for dish, weight in zip(best_sellers, weights)
    }
    order_ids = read_restaurant(spark, data_dir, "orders").select("order_id").distinct()
    sampled = sampling.sample_children(
        order_ids, ["order_id"], probabilities, limit, "item_id", "item_rank", seed
    )
    order_item_id = concat("order_id", lit("_ITEM"), "item_rank")
    return sampled.select(
        order_item_id.alias("order_item_id"), "order_id", "item_rank", "item_id"
    )
