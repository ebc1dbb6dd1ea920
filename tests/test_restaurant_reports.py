"""Tests that compare each restaurant report with its reference SQL and check its physical plan."""

import re

import pytest

from tallyword.plans.restaurant import audits, database, loads, samples, views
from tests.helpers import (
    assert_matches_statement,
    count_spark_jobs,
    get_executed_plan,
    collect_sorted,
)

READ_ONLY_JOBS = [
    *views.ALL_TIME_VIEWS,
    *views.AS_OF_VIEWS,
    audits.recent_order_summary,
    audits.revenue_by_location,
    audits.recent_item_coverage,
    audits.location_day_coverage,
    audits.declared_key_audit,
    audits.domain_value_audit,
    audits.revenue_reconciliation,
    audits.inventory_stock_ledger,
]
WRITE_JOBS = [
    views.analytics_views_publish,
    loads.restaurant_schema_setup,
    loads.restaurant_fact_load,
    loads.recent_orders_append,
    samples.sequential_order_ids,
]


@pytest.mark.parametrize("job", READ_ONLY_JOBS + WRITE_JOBS)
def test_report_matches_reference_sql(request, result_of, any_data, job):
    assert_matches_statement(
        result_of(request.function, job, any_data), job.__name__, any_data
    )


@pytest.mark.parametrize(
    "job, column, descending",
    [
        (views.top_items, "total_revenue", True),
        (views.slow_moving_items, "total_sold", False),
        (views.category_performance, "total_revenue", True),
        (views.peak_hours, "hour_of_day", False),
        (views.day_of_week_performance, "day_of_week", False),
        (views.customer_frequency, "lifetime_value", True),
        (views.monthly_trends, "location_id", False),
        (views.same_store_sales_growth, "location_id", False),
        (audits.revenue_by_location, "period", False),
    ],
)
def test_report_is_sorted_with_nulls_last(spark, small_data, job, column, descending):
    values = [row[column] for row in job(spark, small_data).collect()]
    sorted_non_null = sorted(
        (value for value in values if value is not None), reverse=descending
    )
    assert sorted_non_null and values[: len(sorted_non_null)] == sorted_non_null


@pytest.mark.parametrize("job", READ_ONLY_JOBS)
def test_report_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    spark, tiny_data, settings, job
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(job(spark, tiny_data))
    assert not [
        operator for operator in ("Python", "Arrow", "Cartesian") if operator in plan
    ]
    # Only Bloom filters are broadcast regardless of the threshold, because their size is bounded.
    assert all(
        "_filter_row" in join for join in re.findall(r"Broadcast\w*Join.*", plan)
    )


def test_date_and_status_filters_are_pushed_down(spark, tiny_data, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(views.top_items(spark, tiny_data))
    assert (
        "EqualTo(status,Completed)" in plan
        and "GreaterThanOrEqual(order_date,2024-12-20)" in plan
    )
    assert "notes" not in plan and "modifications" not in plan


def test_publishing_views_triggers_no_spark_jobs(spark, tiny_data, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert count_spark_jobs(spark, lambda: views.publish_views(spark, tiny_data)) == 0
    assert count_spark_jobs(spark, spark.table("top_items").collect) > 0


@pytest.mark.parametrize(
    "threshold, narrowing", [("10m", "LeftSemi"), ("-1", "Subquery")]
)
def test_dashboard_filters_order_lines_before_aggregation(
    spark, tiny_data, settings, threshold, narrowing
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    dashboard_df = views.executive_dashboard(spark, tiny_data)
    assert (
        narrowing
        in re.search(
            r"(?s)partial_sum\(line_total.*?FileScan", get_executed_plan(dashboard_df)
        )[0]
    )
    assert_matches_statement(dashboard_df, "executive_dashboard", tiny_data)


def test_recent_period_views_read_only_recent_month_partitions(
    spark, tiny_data, tmp_path
):
    loads.restaurant_schema_setup(spark, tiny_data, str(tmp_path))
    loads.restaurant_fact_load(spark, tiny_data, str(tmp_path))
    months = {
        re.search(r"=(\d+)/", file)[1]
        for file in views.peak_hours(spark, str(tmp_path)).inputFiles()
    }
    assert min(months) == "202412"
    for view in views.AS_OF_VIEWS:
        assert_matches_statement(view(spark, str(tmp_path)), view.__name__, tiny_data)


def test_new_session_reads_same_views_from_catalog(spark, any_data, tmp_path):
    report = database.restaurant_catalog_build(
        spark, any_data, str(tmp_path / "a folder")
    ).collect()
    new_session = spark.newSession()
    assert sorted(row.object_type for row in report) == ["table"] * 10 + ["view"] * 20
    for schema, name, object_type, row_count, revenue_sum in report:
        actual = new_session.table(f"{schema}.{name}").toArrow()
        revenues = (
            actual["total_revenue"].drop_null().to_pylist()
            if "total_revenue" in actual.column_names
            else []
        )
        assert (row_count, revenue_sum) == (
            actual.num_rows,
            sum(revenues) if revenues else None,
        )
        if object_type == "view":
            assert_matches_statement(actual, name, any_data)
            assert (
                new_session.table(f"{schema}.{name}").dtypes
                == getattr(views, name)(spark, any_data).dtypes
            )

    new_session.sql(
        "INSERT INTO raw_data.orders (location_id, status, total_amount) VALUES ('new', 'Completed', 5)"
    )
    assert collect_sorted(
        new_session.table("analytics.daily_revenue").filter("location_id = 'new'"),
        "daily_revenue",
    ) == [(5,)]


def test_catalog_bucket_count_scales_with_order_line_count(
    spark, tiny_data, tmp_path, monkeypatch
):
    line_count = spark.read.parquet(f"{tiny_data}/order_items.parquet").count()
    monkeypatch.setattr(
        "tallyword.operators.partitioning.TASK_ROWS", line_count // 10 + 1
    )
    report_df = database.restaurant_catalog_build(spark, tiny_data, str(tmp_path))
    assert ("order_items", line_count) in collect_sorted(
        report_df, "object_name", "row_count"
    )
    for table in "orders", "order_items":
        assert ("Num Buckets", "10") in collect_sorted(
            spark.sql(f"DESC EXTENDED raw_data.{table}"), "col_name", "data_type"
        )
