"""Tests that recent-period views scan and shuffle little data outside the period, regardless of its order volume."""

import re
from functools import partial

import pytest
from pyspark.sql.functions import col, expr, format_string, when

from tallyword.kpi import menu
from tallyword.operators import key_ranges
from tallyword.operators.bloom import bloom_filter_rows
from tallyword.operators.joins import narrowed_to
from tallyword.plans.restaurant import database, views
from tests.helpers import (
    assert_matches_statement,
    count_spark_jobs,
    collect_sorted,
    run_sql,
)

PERIODS = {
    "executive_dashboard": "order_date BETWEEN '2025-01-01' AND '2025-01-31'",
    "top_items": "order_date >= '2024-12-20'",
    "category_performance": "order_date >= '2024-12-20'",
    "slow_moving_items": "order_date >= '2024-10-20'",
}


@pytest.fixture(autouse=True)
def as_on_a_cluster(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


def steps(node, ancestors=()):
    """Yield a tuple for each physical plan node: the node followed by its ancestors, nearest first."""
    yield node, *ancestors
    for i in range(node.children().size()):
        yield from steps(node.children().apply(i), (node, *ancestors))


def find_scans(df, column):
    paths = steps(df._jdf.queryExecution().executedPlan())
    return [
        path
        for path in paths
        if path[0].nodeName().startswith("Scan")
        and column in path[0].output().toString()
    ]


def get_metric(node, name):
    return node.metrics().apply(name).value()


def count_lines_in_period(period_predicate, data_dir):
    orders_sql = f"SELECT order_id FROM pos_orders WHERE status = 'Completed' AND {period_predicate}"
    return run_sql(
        f"FROM order_items WHERE order_id IN ({orders_sql})", data_dir
    ).num_rows


def count_lines_after_filter(view_df):
    """Count the order lines that passed an executed view's filter, asserting that it precedes their first shuffle."""
    [path] = find_scans(view_df, "line_total")
    node_names = [node.nodeName() for node in path]
    assert node_names.index("BroadcastHashJoin") < node_names.index("Exchange")
    return get_metric(path[node_names.index("BroadcastHashJoin")], "numOutputRows")


@pytest.mark.parametrize(
    "bytes_per_key, false_share", [(2, 0.008), (1, 0.04), (0.001, 1)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, bytes_per_key, false_share
):
    df = spark.range(200_000).select(format_string("order %d", "id").alias("key"), "id")
    filtered_df = bloom_filter_rows(
        df, df.filter("id % 4 = 0"), "key", int(50_000 * bytes_per_key)
    )
    counts = dict(filtered_df.groupBy(col("id") % 4 == 0).count().collect())
    assert counts[True] == 50_000 and counts[False] <= false_share * 150_000


def test_prefilter_is_lazy_and_returns_no_rows_for_empty_keys(spark):
    assert (
        count_spark_jobs(
            spark, lambda: narrowed_to(spark.range(9), spark.range(3), "id")
        )
        == 0
    )
    assert narrowed_to(spark.range(9), spark.range(3).filter("id > 5"), "id").isEmpty()


@pytest.mark.parametrize("name, period", PERIODS.items())
def test_view_shuffles_few_order_lines_outside_period(spark, small_data, name, period):
    view_df = getattr(views, name)(spark, small_data)
    assert_matches_statement(view_df, name, small_data)
    assert (
        1
        <= count_lines_after_filter(view_df) / count_lines_in_period(period, small_data)
        < 1.1
    )


def test_over_capacity_bloom_filter_stores_only_keys_outside_dense_ranges(
    spark, monkeypatch
):
    monkeypatch.setattr(key_ranges, "_SAMPLE_ROWS", 20_000)
    key = when(col("id") < 200_000, format_string("order %06d", "id")).when(
        col("id") % 9 > 0, "order 1 hot"
    )
    df = spark.range(320_000).select(key.alias("key"), "id")
    in_dense_range = "(id BETWEEN 50000 AND 59999 OR id >= 170000) AND id % 20 > 0"
    is_match = expr(f"id < 200000 AND ({in_dense_range} OR id % 150 = 1)")
    counts = dict(
        narrowed_to(df, df.filter(is_match), "key", 4_096)
        .groupBy(is_match)
        .count()
        .collect()
    )
    assert (
        counts[True] == df.filter(is_match).count()
        and counts[False] < 0.1 * counts[True]
    )
    assert (
        bloom_filter_rows(df, df.filter(is_match), "key", 4_096).count()
        > 4 * counts[True]
    )


def test_sparse_keys_and_empty_tables_have_no_dense_ranges(spark):
    df = spark.range(5_000)
    assert key_ranges.find_dense_ranges(
        df, df.filter("id BETWEEN 64 AND 1023"), "id"
    ) == [(64, 1023)]
    for input_df, keys_df in (
        (df, df.filter("id % 5 = 0")),
        (df, df.limit(0)),
        (df.limit(0), df),
    ):
        assert key_ranges.find_dense_ranges(input_df, keys_df, "id") == []


def test_view_is_pruned_at_ten_times_bloom_filter_capacity(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr(menu, "narrowed_to", partial(narrowed_to, max_filter_bytes=256))
    view_df = views.top_items(spark, small_data)
    assert_matches_statement(view_df, "top_items", small_data)
    assert (
        1
        <= count_lines_after_filter(view_df)
        / count_lines_in_period(PERIODS["top_items"], small_data)
        < 1.25
    )


def test_catalog_views_prune_partitions_and_join_order_lines_without_shuffle(
    spark, small_data
):
    database.restaurant_catalog_build(spark, small_data)
    num_partitions = spark.sql("SHOW PARTITIONS raw_data.orders").count()
    for name in [*PERIODS, "peak_hours", "table_turnover", "food_cost_summary"]:
        view_df = spark.table(f"analytics.{name}")
        view_df.collect()
        partitions_read = [
            get_metric(path[0], "numPartitions")
            for path in find_scans(view_df, "_month")
        ]
        assert (
            max(partitions_read) == num_partitions
            if name == "food_cost_summary"
            else max(partitions_read) <= 5 < num_partitions / 2
        )
        for path in find_scans(view_df, "line_total"):
            before_shuffle = re.split(
                "Exchange", "\n".join(node.simpleString(9) for node in path)
            )[0]
            assert re.search(r"Join \[order_id", before_shuffle)

    spark.sql(
        """INSERT INTO raw_data.orders (location_id, status, order_date, order_time)
        VALUES ('new', 'Completed', DATE '2025-01-19', 0)"""
    )
    assert collect_sorted(
        spark.table("analytics.peak_hours").filter("location_id = 'new'"), "order_count"
    ) == [(1,)]
