"""Incrementally update daily revenue and monthly food cost from streams of orders and line items.

The exact distinct count and the unbounded join both require retaining every order id indefinitely.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tallyword.functions.dates import month_start
from tallyword.kpi import costs, sales
from tallyword.sources.files import watch_rows
from tallyword.sources.inputs import read_input
from tallyword.sources.keyed_log import KeyedLog
from tallyword.sources.restaurant_schema import ORDER_ITEMS, ORDERS
from tallyword.sources.table import Table
from tallyword.sources.workspace import materialize, new_folder
from tallyword.streaming.batches import (
    deduplicate_stream,
    start_batches,
    rocksdb_state_settings,
)
from tallyword.streaming.replay import WAVES, deliver_rows

_ORDER_KEYS = ("order_id", "location_id", "order_date", "status")
_ORDER_AMOUNTS = ("total_amount", "tip_amount", "discount_amount")
_LINE_COLUMNS = ("order_id", "quantity", "unit_cost", "line_total")


def start_daily_revenue(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    every: timedelta | None = None,
    num_state_stores: int | None = None,
) -> StreamingQuery:
    """Update the `daily_revenue` table from the orders in `inbox` by upserting the days that each batch changes.

    Seen ids and running totals are kept in streaming state, so a batch never rereads earlier orders.
    `num_state_stores` is fixed when the query first starts, so choose it for the stream's eventual size.
    """
    revenue_table = Table(spark, f"{out_dir}/daily_revenue")
    day_keys = ["location_id", "order_date"]
    orders_df = sales.completed(watch_rows(spark, inbox, ORDERS.columns))
    new_ids_df = deduplicate_stream(orders_df.select(*day_keys, "order_id"))
    events_df = orders_df.select(*day_keys, *_ORDER_AMOUNTS).unionByName(
        new_ids_df, allowMissingColumns=True
    )
    totals_df = sales.daily_totals(events_df, num_orders=count("order_id"))

    def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
        # Evaluating a batch advances the streaming state, so it must be evaluated exactly once, even on a replay.
        updates_df = materialize(batch_df, "changed-days")
        revenue_table.upsert(
            updates_df, updates_df.select("transaction_date", "location_id"), load_id
        )

    return start_batches(
        totals_df,
        f"{out_dir}/daily_revenue_progress",
        upsert_batch,
        every,
        rocksdb_state_settings(spark, num_state_stores),
    )


def start_food_cost(
    spark: SparkSession,
    order_inbox: str,
    line_inbox: str,
    out_dir: str,
    every: timedelta | None = None,
    bucket_bytes: int = KeyedLog.bucket_bytes,
) -> StreamingQuery:
    """Update the `food_cost` table from orders and line items that arrive separately, in either order.

    A stream-stream join would emit every (order, line item) pair, which is quadratic for a heavily duplicated id.
    Instead, each batch is pre-aggregated by order id and appended to a ledger. New orders are joined to all line items
    so far, and new line items to earlier orders, so each pair is counted once, when its later side arrives. A batch
    reads only the recent ledger entries and the buckets that contain its own ids.
    """
    ledger = KeyedLog(
        Table(spark, f"{out_dir}/food_cost_ledger"), "order_id", bucket_bytes
    )
    cost_table = Table(spark, f"{out_dir}/food_cost")
    month_keys = ["month", "location_id"]

    def join_entries(
        order_source_df: DataFrame, line_source_df: DataFrame
    ) -> DataFrame:
        counts_df = order_source_df.filter("is_order").select(
            "order_id", *month_keys, "order_rows"
        )
        return counts_df.join(
            line_source_df.filter("NOT is_order").select("order_id", "revenue", "cogs"),
            "order_id",
        )

    def upsert_batch(batch_df: DataFrame, load_id: str) -> None:
        grouped = batch_df.groupBy("is_order", "order_id", *month_keys)
        aggregated_df = grouped.agg(
            count_if("is_order").alias("order_rows"), *costs.line_sums()
        )
        new_df = ledger.table.append(
            aggregated_df.withColumn("load_id", lit(load_id)), load_id
        )
        ledger_df = ledger.rows_for(new_df)
        delta_df = join_entries(new_df, ledger_df).union(
            join_entries(ledger_df.filter(col("load_id") != load_id), new_df)
        )
        totals_df = materialize(
            _add_to_stored_totals(costs.compute_joined_totals(delta_df), cost_table),
            "changed-months",
        )
        cost_table.upsert(totals_df, totals_df.select(month_keys), load_id)
        if ledger.compaction_is_due():
            ledger.compact(ledger.table.read())

    orders_df = sales.completed(watch_rows(spark, order_inbox, ORDERS.columns)).select(
        "order_id",
        "location_id",
        month_start("order_date").alias("month"),
        lit(True).alias("is_order"),
    )
    lines_df = watch_rows(spark, line_inbox, ORDER_ITEMS.columns).select(
        *_LINE_COLUMNS, lit(False).alias("is_order")
    )
    events_df = orders_df.unionByName(lines_df, allowMissingColumns=True)
    return start_batches(
        events_df, f"{out_dir}/food_cost_progress", upsert_batch, every
    )


def daily_revenue_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, waves: int = WAVES
) -> DataFrame:
    """Replay all orders as a stream, and return the stored revenue per restaurant and day."""
    out_dir = out_dir or new_folder(spark, "daily-revenue")
    orders_df = read_input(spark, data_dir, "pos_orders").select(
        *_ORDER_KEYS, *_ORDER_AMOUNTS
    )
    for _ in deliver_rows(orders_df, f"{out_dir}/inbox", waves):
        start_daily_revenue(spark, f"{out_dir}/inbox", out_dir)
    return Table(spark, f"{out_dir}/daily_revenue").read()


def food_cost_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, waves: int = WAVES
) -> DataFrame:
    """Replay all orders and line items as two streams, and return the stored food cost per restaurant and month."""
    out_dir = out_dir or new_folder(spark, "food-cost")
    order_inbox = f"{out_dir}/order_inbox"
    line_inbox = f"{out_dir}/line_inbox"
    order_waves = deliver_rows(
        read_input(spark, data_dir, "pos_orders").select(*_ORDER_KEYS),
        order_inbox,
        waves,
    )
    line_waves = deliver_rows(
        read_input(spark, data_dir, "order_items").select(*_LINE_COLUMNS),
        line_inbox,
        waves,
    )
    for _ in zip(order_waves, line_waves):
        start_food_cost(spark, order_inbox, line_inbox, out_dir)
    return Table(spark, f"{out_dir}/food_cost").read()


def _add_to_stored_totals(delta_df: DataFrame, cost_table: Table) -> DataFrame:
    """Add `delta_df` to the stored totals and return the new totals for the affected months."""
    df = delta_df.withColumn("changed", lit(True))
    if cost_table.exists():
        df = df.unionByName(
            cost_table.read().select(*delta_df.columns, lit(False).alias("changed"))
        )
    return (
        costs.aggregate_food_cost(df, bool_or("changed").alias("changed"))
        .filter("changed")
        .drop("changed")
    )
