"""Tests for the restaurant views and loads with hand-calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest

from tallyword.plans.restaurant import loads, reach, views
from tallyword.sources.table import Table
from tests.helpers import collect_sorted, run_sql, write_inputs


def order(order_id, order_date, total, location="A", status="Completed"):
    base_fields = {
        "order_id": order_id,
        "location_id": location,
        "order_date": order_date and date.fromisoformat(order_date),
    }
    return {**base_fields, "total_amount": Decimal(total), "status": status}


def line(order_id, item, quantity, total, unit_cost="1.00", voided=False):
    amounts = {
        "line_total": Decimal(total),
        "unit_cost": Decimal(unit_cost),
        "unit_price": Decimal(1),
    }
    identifiers = {
        "order_item_id": f"{order_id} {item}",
        "order_id": order_id,
        "item_id": item,
        "item_name": item,
    }
    return {**identifiers, **amounts, "quantity": quantity, "is_voided": voided}


def make_shift(day, cost):
    return {
        "schedule_id": day,
        "location_id": "A",
        "shift_date": date.fromisoformat(day),
        "labor_cost": Decimal(cost),
    }


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("chain"),
        locations=[
            {
                "location_id": "A",
                "location_name": "Busy",
                "is_active": True,
                "opened_date": date(2025, 1, 1),
            },
            {"location_id": "B", "location_name": "Quiet", "is_active": True},
            {"location_id": "C", "location_name": "Closed", "is_active": False},
            {"location_id": "D", "location_name": "n" * 201},
        ],
        menu_items=[{"item_id": "soup", "item_name": "Soup", "category_id": "c1"}],
        lookups=[
            ("c1", "category", "Soups"),
            ("p1", "payment_type", "n" * 51),
            ("s1", "inventory_item", None),
        ],
        pos_orders=[
            order("twin", "2025-01-10", "30.00"),
            order("twin", "2025-01-10", "10.00"),
            order("lost", "2025-01-11", "5.00", status="Cancelled"),
            order("back", "2025-01-11", "-2.00", status="Refunded"),
            order("free", "2024-11-05", "8.00"),
            order("twin", "2024-10-05", "4.00", status="completed"),
            order("autumn", "2024-10-25", "4.00"),
            order("nowhere", None, "1.00", location=None, status="Cancelled"),
        ],
        order_items=[
            line("twin", "soup", 1, "31.00", "0.50", voided=True),
            line("twin", "special", 5, "1.00", "0.10"),
            line("free", "bread", 9, "0.00"),
            line("orphan", "soup", 1, "9.00"),
        ],
        employee_schedules=[
            make_shift("2025-01-10", "10.00"),
            make_shift("2025-01-12", "6.00"),
        ],
        inventory_transactions=[],
        customer_reviews=[],
    )


def test_duplicate_order_id_counts_once_but_amounts_and_lines_count_per_row(
    spark, chain
):
    assert (date(2025, 1, 10), 1, 40) in collect_sorted(
        views.daily_revenue(spark, chain),
        "transaction_date",
        "num_orders",
        "daily_revenue",
    )
    assert collect_sorted(views.food_cost_summary(spark, chain)) == [
        ("A", date(2024, 11, 1), 0, 9, None),
        ("A", date(2025, 1, 1), 64, 2, Decimal("3.13")),
    ]


def test_item_missing_from_menu_has_null_category(spark, chain):
    items = collect_sorted(views.top_items(spark, chain), "item_name", "category_name")
    assert items == [("soup", "Soups"), ("special", None)]
    assert collect_sorted(
        views.category_performance(spark, chain), "category_name", "total_items_sold"
    ) == [("Soups", 2)]


def test_slow_moving_items_excludes_item_with_ten_units_sold(spark, chain):
    assert collect_sorted(
        views.slow_moving_items(spark, chain), "item_name", "total_sold"
    ) == [("bread", 9), ("soup", 2)]


def test_daily_revenue_is_zero_without_sales_and_prime_cost_is_null_without_shifts(
    spark, chain
):
    assert collect_sorted(
        views.labor_analysis(spark, chain), "daily_revenue", "labor_cost_percentage"
    ) == [(0, 0), (40, 25)]
    assert collect_sorted(views.prime_cost(spark, chain), "prime_cost") == [
        (18,),
        (None,),
    ]


def test_growth_is_null_after_a_month_without_sales(spark, chain):
    growth = collect_sorted(
        views.same_store_sales_growth(spark, chain), "month", "mom_growth_percentage"
    )
    assert growth == [
        (date(2024, 10, 1), None),
        (date(2024, 11, 1), 100),
        (date(2025, 1, 1), None),
    ]


def test_cancellation_rate_uses_all_orders_with_known_location_and_month(spark, chain):
    cancellations = collect_sorted(views.cancelled_orders(spark, chain))
    assert cancellations == [
        ("A", date(2025, 1, 1), 2, 3, 50),
        (None, None, 1, 1, None),
    ]


def test_dashboard_includes_all_active_locations(spark, chain):
    assert collect_sorted(views.executive_dashboard(spark, chain)) == [
        (
            "A",
            "Busy",
            None,
            40,
            1,
            20.0,
            Decimal("3.13"),
            12.5,
            Decimal("28.13"),
            0,
            0.0,
            0,
            19,
        ),
        ("B", "Quiet", None, 0, 0, 0.0, 0, 0.0, 0, 0, 0.0, 0, None),
    ]


def test_republishing_views_updates_as_of_date(spark, chain):
    for as_of, expected_revenue in [(date(2025, 1, 20), 40), (date(2024, 11, 30), 48)]:
        assert len(views.publish_views(spark, chain, as_of)) == 20
        assert (
            spark.sql("SELECT sum(mtd_revenue) FROM executive_dashboard").first()[0]
            == expected_revenue
        )


def test_schema_setup_truncates_fact_tables_and_rejects_rows_over_length_limit(
    spark, chain, tmp_path
):
    loads.restaurant_fact_load(spark, chain, str(tmp_path))
    loaded_rows = collect_sorted(
        loads.restaurant_schema_setup(spark, chain, str(tmp_path)),
        "row_id",
        "is_active",
    )
    assert loaded_rows == [
        ("A", True),
        ("B", True),
        ("C", False),
        ("c1", True),
        ("s1", None),
        ("soup", None),
    ]
    assert collect_sorted(
        Table(spark, f"{tmp_path}/rejected_rows").read(), "table_name", "reason"
    ) == [
        ("locations", "location_name is longer than 200 characters"),
        ("payment_types", "payment_type_name is longer than 50 characters"),
    ]
    orders_df = Table(spark, f"{tmp_path}/orders").read()
    assert orders_df.isEmpty() and orders_df.schema["order_id"].metadata == {
        "primary_key": True
    }


def test_interrupted_fact_load_resumes_without_duplicates(
    spark, chain, tmp_path, monkeypatch
):
    original_append = Table.append

    def fail_on_order_items(table, *args, **kwargs):
        if table.path.endswith("order_items"):
            raise InterruptedError
        original_append(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", fail_on_order_items)
        loads.restaurant_fact_load(spark, chain, str(tmp_path))
    counts = collect_sorted(
        loads.restaurant_fact_load(spark, chain, str(tmp_path)),
        "table_name",
        "row_count",
    )
    assert counts == [
        ("CUSTOMER_REVIEWS", 0),
        ("EMPLOYEE_SCHEDULES", 2),
        ("ORDERS", 8),
        ("ORDER_ITEMS", 4),
    ]


def test_append_is_idempotent_and_fails_before_commit_on_unexpected_rows(
    spark, chain, tmp_path
):
    expected = [("ORDERS", 4, 4, 8, 1), ("ORDER_ITEMS", 2, 2, 4, 0)]
    for _ in range(2):
        assert (
            collect_sorted(loads.recent_orders_append(spark, chain, str(tmp_path)))
            == expected
        )
    orders_table, items_table = (
        Table(spark, f"{tmp_path}/{name}") for name in ("orders", "order_items")
    )
    orders_table.truncate()
    items_table.append(items_table.read())
    versions_before = orders_table.version(), items_table.version()
    with pytest.raises(ValueError, match="order_items holds other rows"):
        loads.recent_orders_append(spark, chain, str(tmp_path))
    assert (orders_table.version(), items_table.version()) == versions_before
    assert (
        collect_sorted(
            loads.recent_orders_append(spark, chain, str(tmp_path), truncate_first=True)
        )
        == expected
    )


def test_approx_customer_counts_are_close_to_exact_counts(spark, any_data):
    exact_counts = run_sql(
        """SELECT location_id, period, count(*) AS order_rows, count(DISTINCT customer_phone) AS customers
        FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), 'all']) AS period FROM pos_orders)
        WHERE status = 'Completed' AND location_id NOTNULL AND order_date NOTNULL AND customer_phone NOTNULL
        GROUP BY ALL ORDER BY ALL""",
        any_data,
    ).to_pylist()
    for (*keys, estimate), expected in zip(
        collect_sorted(reach.unique_customers_approx(spark, any_data)),
        exact_counts,
        strict=True,
    ):
        assert keys == [
            expected["location_id"],
            expected["period"],
            expected["order_rows"],
        ]
        assert estimate == pytest.approx(expected["customers"], rel=0.03)
