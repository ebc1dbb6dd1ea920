"""Specs for the restaurant chain's raw tables: schemas, keys, defaults, length limits and allowed values."""

from tallyword.sources.spec import TableSpec

LOCATIONS = TableSpec(
    "locations",
    """location_id string, location_name string, address string, city string, state string, zip_code string,
    phone string, opened_date date, timezone string, is_active boolean""",
    primary_key="location_id",
    defaults={"is_active": "true"},
    max_lengths={"location_id": 50, "location_name": 200},
)

CATEGORIES = TableSpec(
    "categories",
    "category_id string, category_name string, display_order int, is_active boolean",
    primary_key="category_id",
    defaults={"is_active": "true"},
    max_lengths={"category_id": 50, "category_name": 100},
)

MENU_ITEMS = TableSpec(
    "menu_items",
    """item_id string, item_name string, category_id string, description string, selling_price decimal(10,2),
    cost_price decimal(10,2), prep_time_minutes int, calories int, is_vegetarian boolean, is_spicy boolean,
    is_active boolean, created_date timestamp_ntz""",
    primary_key="item_id",
    parents={"category_id": "categories"},
    defaults={"is_active": "true", "created_date": "localtimestamp()"},
    max_lengths={"item_id": 50, "item_name": 200},
)

PAYMENT_TYPES = TableSpec(
    "payment_types",
    "payment_type_id string, payment_type_name string",
    primary_key="payment_type_id",
    max_lengths={"payment_type_id": 50, "payment_type_name": 50},
)

INVENTORY_ITEMS = TableSpec(
    "inventory_items",
    """inventory_item_id string, item_name string, unit_of_measure string, category string,
    reorder_point decimal(10,2), unit_cost decimal(10,2)""",
    primary_key="inventory_item_id",
    max_lengths={"inventory_item_id": 50, "item_name": 200},
)

EMPLOYEES = TableSpec(
    "employees",
    """employee_id string, location_id string, first_name string, last_name string, role string,
    hourly_rate decimal(10,2), hire_date date, is_active boolean""",
    primary_key="employee_id",
    parents={"location_id": "locations"},
    defaults={"is_active": "true"},
)

# order_time is in seconds since midnight.
ORDERS = TableSpec(
    "orders",
    """order_id string, location_id string, order_number int, order_date date, order_time int,
    order_timestamp timestamp_ntz, order_type string, table_number string, server_id string, customer_name string,
    customer_phone string, subtotal decimal(10,2), tax_amount decimal(10,2), tip_amount decimal(10,2),
    discount_amount decimal(10,2), total_amount decimal(10,2), payment_type_id string, status string, notes string""",
    primary_key="order_id",
    parents={"location_id": "locations", "payment_type_id": "payment_types"},
    allowed_values={
        "order_type": ("Dine-in", "Takeout", "Delivery", "Catering"),
        "status": ("Completed", "Cancelled", "Refunded"),
    },
    dated_by="order_date",
)

ORDER_ITEMS = TableSpec(
    "order_items",
    """order_item_id string, order_id string, item_id string, item_name string, quantity int,
    unit_price decimal(10,2), unit_cost decimal(10,2), line_total decimal(10,2), modifications string,
    is_voided boolean""",
    primary_key="order_item_id",
    parents={"order_id": "orders", "item_id": "menu_items"},
    defaults={"is_voided": "false"},
)

EMPLOYEE_SCHEDULES = TableSpec(
    "employee_schedules",
    """schedule_id string, employee_id string, location_id string, shift_date date, clock_in_time timestamp_ntz,
    clock_out_time timestamp_ntz, hours_worked decimal(5,2), labor_cost decimal(10,2)""",
    primary_key="schedule_id",
    parents={"employee_id": "employees", "location_id": "locations"},
    dated_by="shift_date",
)

INVENTORY_TRANSACTIONS = TableSpec(
    "inventory_transactions",
    """transaction_id string, location_id string, inventory_item_id string, transaction_date date,
    transaction_type string, quantity decimal(10,2), unit_cost decimal(10,2), total_cost decimal(10,2),
    supplier_name string, notes string""",
    primary_key="transaction_id",
    parents={"location_id": "locations", "inventory_item_id": "inventory_items"},
    allowed_values={"transaction_type": ("Purchase", "Usage", "Waste", "Adjustment")},
    dated_by="transaction_date",
)

CUSTOMER_REVIEWS = TableSpec(
    "customer_reviews",
    """review_id string, location_id string, review_date date, platform string, rating decimal(2,1),
    review_text string, sentiment string""",
    primary_key="review_id",
    parents={"location_id": "locations"},
    allowed_values={"sentiment": ("Positive", "Negative", "Neutral")},
    dated_by="review_date",
)

DIMENSIONS = (LOCATIONS, MENU_ITEMS, CATEGORIES, PAYMENT_TYPES, INVENTORY_ITEMS)
FACTS = (
    ORDERS,
    ORDER_ITEMS,
    EMPLOYEE_SCHEDULES,
    INVENTORY_TRANSACTIONS,
    CUSTOMER_REVIEWS,
)
RAW_TABLES = {spec.name: spec for spec in (*DIMENSIONS, EMPLOYEES, *FACTS)}
