"""Tests for reports on a small synthetic dataset with hand-calculated expected values.

As of 20 January 2025, the last 30 days begin on 21 December, the last month on 20 December, the last 90 days on
22 October and the last three months on 20 October.
"""

from datetime import date
from decimal import Decimal as D

import pytest

from tallyword.plans.invoices.extraction import invoice_vendor_spend
from tallyword.plans.restaurant import audits, views
from tallyword.plans.support.translation import product_complaint_report
from tests.helpers import sort_rows, collect_sorted, stage, write_inputs

OCT = date(2024, 10, 1)
DEC = date(2024, 12, 1)
JAN = date(2025, 1, 1)
FEB = date(2025, 2, 1)
OCT_19, OCT_20, OCT_21, OCT_22 = (OCT.replace(day=day) for day in (19, 20, 21, 22))
DEC_19, DEC_20, DEC_21, DEC_31 = (DEC.replace(day=day) for day in (19, 20, 21, 31))


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


ORDERS = table(
    "order_id location_id order_date order_time order_type table_number customer_phone payment_type_id status "
    "subtotal tax_amount total_amount",
    (
        "a",
        "A",
        DEC_21,
        43_200,
        "Dine-in",
        "1",
        "555",
        "cash",
        "Completed",
        D(9),
        D(1),
        D(10),
    ),
    (
        "a",
        "A",
        DEC_21,
        43_200,
        "Dine-in",
        "1",
        "555",
        "cash",
        "Completed",
        D(9),
        D(1),
        D(10),
    ),
    (
        "b",
        "A",
        DEC_20,
        46_799,
        "Dine-in",
        "1",
        "555",
        "card",
        "Completed",
        D(4),
        None,
        D(5),
    ),
    (
        "c",
        "A",
        DEC_19,
        0,
        "Takeout",
        None,
        "777",
        "cash",
        "Completed",
        D(7),
        None,
        D(7),
    ),
    ("d", "A", FEB, None, None, "2", None, "gold", "Completed", None, None, None),
    ("e", "A", OCT_22, 0, "Takeout", None, "555", None, "Completed", D(3), None, D(3)),
    ("f", "X", OCT_21, 0, "Takeout", None, "555", None, "Completed", D(2), None, D(2)),
    ("g", None, None, 0, "Takeout", None, None, None, "Completed", D(1), None, D(1)),
    ("h", "A", JAN, 0, "Dine-in", "1", "555", "cash", "completed", D(50), None, D(50)),
)
LINES = table(
    "order_item_id order_id item_id line_total is_voided",
    ("1", "a", "soup", D("4.50"), True),
    ("1", "a", "soup", D("4.50"), None),
    ("2", "b", "stew", D(6), False),
    ("3", "lost", None, D(8), False),
    ("4", None, "soup", D(8), False),
)
REVIEWS = table(
    "review_id location_id review_date rating sentiment",
    ("r", "A", OCT_20, D(5), "Positive"),
    ("r", "A", OCT_20, D(5), "Positive"),
    ("s", "A", FEB, None, None),
    ("t", "A", OCT_19, D(1), "Negative"),
    ("u", "X", JAN, D(3), "Neutral"),
)
MOVEMENTS = table(
    "transaction_id location_id inventory_item_id transaction_date transaction_type quantity unit_cost total_cost "
    "supplier_name",
    ("m", "A", "leek", DEC_31, "Purchase", D(10), D(1), D(10), "ACME"),
    ("m", "A", "leek", DEC_31, "Purchase", D(10), D(1), D(10), "ACME"),
    ("n", "A", "leek", DEC, "Purchase", None, D(4), None, "Acme"),
    ("o", "A", "leek", JAN, "Purchase", D(1), None, D(3), "Acme"),
    ("p", "A", "leek", JAN, "Waste", D(30), D(1), D(30), "Acme"),
    ("q", "A", "figs", JAN, "Adjustment", D(-2), None, None, None),
    ("r", None, "leek", JAN, "usage", D(1), None, None, None),
)
CALLS = table(
    "call_id product damage_type transcript",
    (1, "Tent", "torn", "ERSATZ or Refund"),
    (2, "Tent", "torn", "ERSATZ or Refund"),
    (3, "Tent", None, None),
    (4, None, "torn", "refunded"),
)
INVOICE = "Vendor: Acme\nInvoice No: 1\nDate: 2024-12-31\nTotal: 25.00"
INVOICES = {
    "invoices/a": INVOICE,
    "invoices/copy": INVOICE,
    "invoices/credit": "Vendor: ACME\nDate: 12/01/2024\nTotal: -2.00",
    "invoices/no total": "Vendor: Acme\nDate: 2025-01-01",
    "invoices/no date": "Vendor: Acme\nTotal: 9.00",
}

EXPECTED = {
    views.peak_hours: [(12, "A", 2, 20, 10.0), (None, "A", 1, None, None)],
    views.day_of_week_performance: [
        (2, "Tuesday", "A", 1, 3, 3.0),
        (4, "Thursday", "A", 1, 7, 7.0),
        (5, "Friday", "A", 1, 5, 5.0),
        (6, "Saturday", "A", 3, 20, 10.0),
    ],
    views.order_type_mix: [
        ("A", "Dine-in", 3, 25, D("8.33"), 75),
        ("A", None, 1, None, None, 25),
    ],
    views.customer_frequency: [("555", "A", 4, 28, 7.0, OCT_22, DEC_21, 60)],
    views.location_performance: [
        ("A", "Main", None, None, 3, 25, 25 / 3, 25 / 3, 1, 19)
    ],
    views.monthly_trends: [
        ("A", OCT, 1, 3, 3.0, 3.0),
        ("A", DEC, 3, 32, 8.0, 32 / 3),
        ("A", FEB, 1, None, None, None),
        ("X", OCT, 1, 2, 2.0, 2.0),
        (None, None, 1, 1, 1.0, None),
    ],
    views.payment_methods: [
        ("card", None, 1, 5, 5.0, D("33.33")),
        ("cash", "Cash", 2, 20, 10.0, D("66.67")),
    ],
    views.review_summary: [("A", "Main", 3, 5.0, 2, 0, 0, D("66.67"))],
    views.table_turnover: [("A", "1", DEC_21, 2, 10.0)],
    views.inventory_costs: [
        ("A", DEC, "Produce", 20, 20, 2.0),
        ("A", JAN, "Produce", 3, 1, None),
    ],
    audits.recent_order_summary: [
        ("all", 9, OCT_21, FEB, 88, 11),
        ("recent", 4, DEC_21, FEB, 70, D("23.33")),
        ("recent_completed", 3, DEC_21, FEB, 20, 10),
    ],
    audits.revenue_by_location: [
        ("all", "A", 6, 35, 7),
        ("all", "X", 1, 2, 2),
        ("all", None, 1, 1, 1),
        ("last_30_days", "A", 3, 20, None),
    ],
    audits.recent_item_coverage: [("all", 5, 3), ("recent", 2, 1)],
    audits.declared_key_audit: [
        ("pos_orders", "order_id", "primary", 9, 0, 1, 2),
        ("pos_orders", "location_id", "foreign", 9, 1, 1, 1),
        ("pos_orders", "payment_type_id", "foreign", 9, 3, 1, 1),
        ("order_items", "order_item_id", "primary", 5, 0, 1, 2),
        ("order_items", "order_id", "foreign", 5, 1, 1, 1),
        ("order_items", "item_id", "foreign", 5, 1, 1, 1),
        ("employee_schedules", "schedule_id", "primary", 0, 0, 0, 0),
        ("employee_schedules", "location_id", "foreign", 0, 0, 0, 0),
        ("inventory_transactions", "transaction_id", "primary", 7, 0, 1, 2),
        ("inventory_transactions", "location_id", "foreign", 7, 1, 0, 0),
        ("inventory_transactions", "inventory_item_id", "foreign", 7, 0, 1, 1),
        ("customer_reviews", "review_id", "primary", 5, 0, 1, 2),
        ("customer_reviews", "location_id", "foreign", 5, 0, 1, 1),
        ("menu_items", "category_id", "foreign", 1, 0, 1, 1),
    ],
    audits.domain_value_audit: [
        ("pos_orders", "order_type", None, 1, D("11.11")),
        ("pos_orders", "status", "completed", 1, D("11.11")),
        ("inventory_transactions", "transaction_type", "usage", 1, D("14.29")),
        ("customer_reviews", "sentiment", None, 1, 20),
    ],
    audits.revenue_reconciliation: [
        ("A", OCT, 1, 1, 3, 0, 0, 0, 3, 0, 0),
        ("A", DEC, 4, 2, 32, 24, 9, 2, 7, -2, 1),
        ("A", FEB, 1, 1, 0, 0, 0, 0, 0, 0, 0),
        ("X", OCT, 1, 1, 2, 0, 0, 0, 2, 0, 0),
        (None, None, 1, 1, 1, 0, 0, 0, 1, 0, 0),
    ],
    audits.inventory_stock_ledger: [
        ("A", "figs", JAN, 0, 0, 0, 0, -2, -2, 0),
        ("A", "leek", DEC, 0, 0, 0, 0, 0, 0, 0),
        ("A", "leek", DEC_31, 0, 20, 0, 0, 0, 20, 0),
        ("A", "leek", JAN, 20, 1, 0, 30, 0, -9, 30),
    ],
    product_complaint_report: [
        ("Tent", "torn", 2, 2, 2, D("66.67")),
        ("Tent", None, 1, 0, 0, D("33.33")),
        (None, "torn", 1, 1, 0, 100),
    ],
    invoice_vendor_spend: [("acme", DEC, 2, 23, 20, 3), ("acme", JAN, 1, 0, 3, -3)],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("cases"),
        locations=[{"location_id": "A", "location_name": "Main", "opened_date": JAN}],
        menu_items=[{"item_id": "soup", "category_id": "cash"}],
        lookups=[
            ("cash", "payment_type", "Cash"),
            ("card", "payment_type", None),
            ("leek", "inventory_item", "Leek", "Produce"),
            ("g", "glossary", "ersatz", "replacement", "de"),
        ],
        pos_orders=ORDERS,
        order_items=LINES,
        employee_schedules=[],
        inventory_transactions=MOVEMENTS,
        customer_reviews=REVIEWS,
        call_transcripts=CALLS,
        stage_files=stage(INVOICES),
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_expected_rows(spark, data_dir, job):
    assert collect_sorted(job(spark, data_dir)) == sort_rows(EXPECTED[job])
