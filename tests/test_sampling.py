"""Test random draws, sampling and ID assignment for correct distributions and independence from partitioning."""

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product
from math import prod, sqrt

import numpy as np
import pytest
from pyspark.sql.functions import desc, explode, lit

from tallyword.functions.draws import KeyedRandom
from tallyword.operators import partitioning, sampling
from tallyword.operators.numbering import append_with_ids, format_id, number_at_random
from tallyword.plans.restaurant import samples
from tallyword.plans.support.labels import random_permutation
from tallyword.sources.inputs import read_input
from tallyword.sources.table import Table
from tests.helpers import apply, assert_count_near, make_df, collect_sorted


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sampling.sample_by_key(df, ["group", "value"], 0.5, seed),
        lambda df, seed: sampling.sample_per_group(df, ["group"], 2, "rank", seed),
        lambda df, seed: sampling.sample_children(
            df, ["value"], {"a": 0.5, "b": 0.5}, 1, "child", "rank", seed
        ),
        lambda df, seed: df.withColumn(
            "split", sampling.assign_train_eval_split(["value"], seed=seed)
        ),
        lambda df, seed: number_at_random(df, ["group", "value"], "position", seed),
    ],
    ids=["by key", "per group", "children", "split", "permutation"],
)
def test_results_depend_on_seed_but_not_row_order_or_partitioning(spark, draw):
    df = spark.range(300).selectExpr(
        "nullif(id % 7, 0) AS group", "nullif(id % 40, 0) AS value"
    )
    result = collect_sorted(draw(df, 1))
    assert result == collect_sorted(draw(df.orderBy(desc("value")).repartition(3), 1))
    assert result != collect_sorted(draw(df, 2))


def test_null_is_a_distinct_key_value(spark):
    df = make_df(
        spark, "a string, b string", [("x", None), (None, "x"), (None, None), ("", "x")]
    )
    assert df.select(KeyedRandom(["a", "b"]).bits("any")).distinct().count() == 4


def test_keyed_random_rejects_invalid_probabilities_and_empty_ranges(spark):
    with pytest.raises(ValueError, match="add up"):
        KeyedRandom(["id"]).choice("any", {"a": 0.5, "b": 0.6})
    with pytest.raises(ValueError, match="empty"):
        KeyedRandom(["id"]).integer("any", 2, 1)


def test_duplicate_rows_are_sampled_as_separate_candidates(spark):
    num_groups = 6_000
    df = spark.range(num_groups).withColumn("value", explode(lit(["a", "a", "a", "b"])))
    sample_counts = Counter(
        collect_sorted(
            sampling.sample_per_group(df, ["id"], 3, "rank"), "rank", "value"
        )
    )
    for rank in (1, 2, 3):
        assert sample_counts[rank, "a"] + sample_counts[rank, "b"] == num_groups
        assert_count_near(sample_counts[rank, "b"], num_groups, 1 / 4)


def test_samples_up_to_three_line_items_per_order(spark, any_data):
    columns = ["order_id", "order_item_id", "item_id"]
    line_counts = Counter(
        collect_sorted(
            read_input(spark, any_data, "order_items").dropna(subset=["order_id"]),
            *columns,
        )
    )
    sampled_rows = samples.sample_per_group(spark, any_data).collect()
    order_sizes = Counter(order_id for order_id, _, _ in line_counts.elements())
    assert (
        Counter((row.order_id, row.order_item_id, row.item_id) for row in sampled_rows)
        <= line_counts
    )
    expected_ranks = [
        (order_id, rank + 1)
        for order_id, size in order_sizes.items()
        for rank in range(min(size, 3))
    ]
    assert sorted(row[:2] for row in sampled_rows) == sorted(expected_ranks)


def test_hash_sample_keeps_all_reviews_for_each_sampled_key(spark, any_data):
    sampled_df = samples.hash_sample(spark, any_data)
    sample_counts = Counter(row[:3] for row in sampled_df.collect())
    source_counts = Counter(
        collect_sorted(
            read_input(spark, any_data, "customer_reviews"), *sampled_df.columns[:3]
        )
    )
    assert all(source_counts[key] == count for key, count in sample_counts.items())
    assert_count_near(len(sample_counts), len(source_counts), 0.3)


def test_shift_sample_keeps_all_weekday_shifts_and_downsamples_others(spark, any_data):
    def split_weekday_shifts(shifts_df):
        keys = collect_sorted(shifts_df, "schedule_id", "shift_date")
        weekday_keys = [key for key in keys if key[1] and key[1].weekday() < 5]
        return weekday_keys, set(keys) - set(weekday_keys)

    weekday_keys, other_keys = split_weekday_shifts(
        read_input(spark, any_data, "employee_schedules")
    )
    sampled_weekday_keys, sampled_other_keys = split_weekday_shifts(
        samples.weekend_shift_sample(spark, any_data)
    )
    assert sampled_weekday_keys == weekday_keys
    assert_count_near(len(sampled_other_keys), len(other_keys), 0.6)


def test_weighted_choices_are_independent(spark, small_data):
    pair_counts = Counter(
        collect_sorted(
            samples.weighted_choice(spark, small_data), "drawn_type", "drawn_status"
        )
    )
    for (order_type, type_prob), (status, status_prob) in product(
        samples.ORDER_TYPE_CHANCES.items(), samples.STATUS_CHANCES.items()
    ):
        assert_count_near(
            pair_counts[order_type, status],
            pair_counts.total(),
            type_prob * status_prob,
        )


def test_uniform_columns_cover_their_ranges_evenly(spark, small_data):
    rows = samples.uniform_columns(spark, small_data).collect()
    for values, expected_range in [
        ([row.drawn_table for row in rows], range(1, 21)),
        ([int(row.drawn_amount) for row in rows], range(10, 50)),
        ([int(row.drawn_amount % 1 / Decimal("0.01")) for row in rows], range(100)),
        ([row.drawn_time // 3600 for row in rows], range(11, 23)),
        ([row.drawn_time % 3600 for row in rows], range(0, 3600, 60)),
    ]:
        assert set(values) == set(expected_range)
        for count in Counter(values).values():
            assert_count_near(count, len(rows), 1 / len(expected_range))
    for row in rows:
        midnight = row.order_date and datetime.combine(
            row.order_date, datetime.min.time()
        )
        assert row.drawn_timestamp == (
            midnight and midnight + timedelta(seconds=row.drawn_time)
        )


def test_weighted_child_sample_matches_expected_distribution(spark, small_data):
    selection_probs = [weight / 50 for weight in samples.DISH_WEIGHTS]
    order_size_probs = Counter()
    dish_probs = np.zeros(len(selection_probs))
    for mask in product([0, 1], repeat=len(selection_probs)):
        prob = prod(
            p if selected else 1 - p for p, selected in zip(selection_probs, mask)
        )
        order_size_probs[min(sum(mask), 3)] += prob
        dish_probs += np.array(mask) * prob * min(1, 3 / max(sum(mask), 1))

    num_orders = (
        read_input(spark, small_data, "pos_orders")
        .select("order_id")
        .distinct()
        .count()
    )
    sales_counts = Counter(
        item
        for (item,) in collect_sorted(
            read_input(spark, small_data, "order_items"), "item_id"
        )
        if item
    )
    child_rows = samples.weighted_child_sample(spark, small_data).collect()
    order_size_counts = Counter(Counter(row.order_id for row in child_rows).values())
    dish_counts = Counter(row.item_id for row in child_rows)
    for size in (1, 2, 3):
        assert_count_near(order_size_counts[size], num_orders, order_size_probs[size])
    for (dish, _), prob in zip(sales_counts.most_common(), dish_probs):
        assert_count_near(dish_counts[dish], num_orders, prob)
    assert len({(row.order_id, row.item_id) for row in child_rows}) == len(child_rows)
    assert all(
        row.order_item_id == f"{row.order_id}_ITEM{row.item_rank}" for row in child_rows
    )


def test_permutation_is_gapless_and_uncorrelated_with_ids(spark, small_data):
    positions = [
        position
        for _, position in collect_sorted(random_permutation(spark, small_data))
    ]
    assert sorted(positions) == list(range(1, len(positions) + 1))
    for other in (range(len(positions)), np.roll(positions, 1)):
        assert abs(np.corrcoef(positions, other)[0, 1]) < 5 / sqrt(len(positions))


def test_format_id_does_not_truncate_long_numbers(spark):
    assert apply(
        spark, lambda n: format_id("ORD", n, 8), [7, 123_456_789], "bigint"
    ) == ["ORD00000007", "ORD123456789"]


def test_auto_increment_ids_continue_across_loads(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for load_id, num_rows in [("a", 0), ("b", 3), ("c", 2), ("b", 3)]:
        append_with_ids(
            table,
            spark.range(num_rows).select(lit(load_id).alias("load")),
            "id",
            load_id,
        )
    assert collect_sorted(table.read()) == [
        (1, "b"),
        (2, "b"),
        (3, "b"),
        (4, "c"),
        (5, "c"),
    ]


def test_partition_count_scales_with_row_count_without_changing_sample(
    spark, settings, monkeypatch
):
    settings(
        {
            "spark.sql.shuffle.partitions": 2,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(2_000).selectExpr("id % 300 AS group", "id % 900 AS value")
    expected = collect_sorted(sampling.sample_per_group(df, ["group"], 3, "rank"))
    monkeypatch.setattr(partitioning, "TASK_ROWS", 100)
    sampled_df = sampling.sample_per_group(df, ["group"], 3, "rank")
    assert collect_sorted(sampled_df) == expected and len(sampled_df.inputFiles()) == 20
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
