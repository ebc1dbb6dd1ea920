"""Data skew tests: results stay correct and partitions stay balanced when one key holds a third of the rows."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, concat_ws, lit, spark_partition_id, when

from tallyword.kpi import costs, menu
from tallyword.models.translation import GlossaryTranslator
from tallyword.operators.completion import CallConfig, Completer, build_chat_messages
from tallyword.operators.joins import join_lookup, join_salted
from tallyword.operators.numbering import number_in_order
from tallyword.sources.reply_log import ReplyLog
from tests.helpers import make_df, get_executed_plan, collect_sorted


@pytest.fixture(autouse=True)
def as_on_a_cluster(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def make_skewed_df(spark, hot_value):
    key = when(col("id") % 3 == 0, lit(hot_value).cast("long")).otherwise(col("id"))
    return spark.range(30_000, numPartitions=64).withColumn("key", key)


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("hot_value, how", [(7, "inner"), (7, "left"), (None, "left")])
def test_join_distributes_hot_key_across_partitions(spark, hot_value, how):
    df = make_skewed_df(spark, hot_value)
    lookup_df = spark.range(25_000).selectExpr("id AS key", "-id AS found")
    joined_df = join_lookup(df, lookup_df, "key", how, hot_key_rows=1_000)
    assert collect_sorted(joined_df) == collect_sorted(df.join(lookup_df, "key", how))
    assert (
        largest_task_share(joined_df)
        < 0.25
        < largest_task_share(df.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize("join", [join_lookup, join_salted])
def test_join_avoids_skew_when_lookup_size_is_underestimated(spark, settings, join):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "100k",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "1",
        }
    )
    lookup_df = spark.range(2_000).groupBy((col("id") % 1_000).alias("key")).count()
    assert (
        largest_task_share(
            join(make_skewed_df(spark, 7), lookup_df, "key", hot_key_rows=1_000)
        )
        < 0.3
    )


def test_hot_prompt_is_sent_once_and_reply_is_joined_without_skew(spark, tmp_path):
    prompt = when(col("id") % 3 == 0, "same").otherwise(
        (col("id") % 500).cast("string")
    )
    df = spark.range(120_000, numPartitions=64).withColumn("prompt", prompt)
    for _ in ("first run", "rerun"):
        result_df = Completer().complete(
            df, build_chat_messages("prompt"), CallConfig("echo"), store=str(tmp_path)
        )
        assert result_df.filter("completion.response = prompt").count() == 120_000
        assert largest_task_share(result_df) < 0.25
    assert ReplyLog(spark, str(tmp_path)).read().count() == 501


def test_glossary_entries_that_are_small_only_on_disk_are_not_broadcast(
    spark, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "300k"})
    entries = [
        (letter, f"wort{letter}", f"word{letter}", "de")
        for letter in "abcdefghijklmnopqrstuvwxyz"
    ]
    glossary_df = make_df(
        spark, "code string, word string, english string, language string", entries
    )
    german, english = (" ".join(entry[index] for entry in entries) for index in (1, 2))
    df = spark.range(1_000).withColumn("text", concat_ws(" ", lit(german), "id"))
    translated_df = GlossaryTranslator(glossary_df)(
        df, "text", "result", None, "en"
    ).select("id", "result.text")
    assert collect_sorted(translated_df) == [
        (row_id, f"{english} {row_id}") for row_id in range(1_000)
    ]
    assert "Broadcast" not in get_executed_plan(translated_df)


def test_row_numbering_distributes_duplicate_rows_across_partitions(spark):
    numbered_df = number_in_order(
        make_skewed_df(spark, 7).select("key"), ["key"], "number"
    )
    row_numbers, keys = zip(*collect_sorted(numbered_df, "number", "key"))
    assert row_numbers == tuple(range(1, 30_001)) and list(keys) == sorted(keys)
    assert largest_task_share(numbered_df) < 0.25


def test_duplicate_order_ids_do_not_cause_join_explosion(spark):
    num_rows = 200_000
    orders_df = spark.range(num_rows).selectExpr(
        "'same' AS order_id",
        "'L' AS location_id",
        "DATE '2025-01-10' AS order_date",
        "'Completed' AS status",
    )
    lines_df = spark.range(num_rows).selectExpr(
        "'same' AS order_id", "'i' AS item_id", "'Soup' AS item_name", "1 AS quantity"
    )
    lines_df = lines_df.withColumns(
        {
            name: lit(Decimal("2.00"))
            for name in ("unit_price", "unit_cost", "line_total")
        }
    )
    menu_items_df = make_df(spark, "item_id string, category_id string", [])
    categories_df = make_df(spark, "category_id string, category_name string", [])
    assert (
        costs.food_cost_summary(orders_df, lines_df).first().total_revenue
        == 2 * num_rows**2
    )
    top_item = menu.top_items(
        orders_df, lines_df, menu_items_df, categories_df, date(2025, 1, 20)
    ).first()
    assert (top_item.total_sold, top_item.num_orders, top_item.avg_price) == (
        num_rows**2,
        1,
        2.0,
    )
