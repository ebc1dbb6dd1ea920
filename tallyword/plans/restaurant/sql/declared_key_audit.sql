-- Holds for tables that have rows. For an empty one the job reports zeros, and this nothing.
WITH checked(table_name, column_name, kind, value, is_bad) AS (
    SELECT 'pos_orders', 'order_id', 'primary', order_id,
        count(*) OVER (PARTITION BY order_id) > 1 FROM pos_orders
    UNION ALL SELECT 'order_items', 'order_item_id', 'primary', order_item_id,
        count(*) OVER (PARTITION BY order_item_id) > 1 FROM order_items
    UNION ALL SELECT 'employee_schedules', 'schedule_id', 'primary', schedule_id,
        count(*) OVER (PARTITION BY schedule_id) > 1 FROM employee_schedules
    UNION ALL SELECT 'inventory_transactions', 'transaction_id', 'primary', transaction_id,
        count(*) OVER (PARTITION BY transaction_id) > 1 FROM inventory_transactions
    UNION ALL SELECT 'customer_reviews', 'review_id', 'primary', review_id,
        count(*) OVER (PARTITION BY review_id) > 1 FROM customer_reviews
    UNION ALL SELECT 'pos_orders', 'location_id', 'foreign', location_id,
        location_id NOT IN (SELECT location_id FROM locations) FROM pos_orders
    UNION ALL SELECT 'employee_schedules', 'location_id', 'foreign', location_id,
        location_id NOT IN (SELECT location_id FROM locations) FROM employee_schedules
    UNION ALL SELECT 'inventory_transactions', 'location_id', 'foreign', location_id,
        location_id NOT IN (SELECT location_id FROM locations) FROM inventory_transactions
    UNION ALL SELECT 'customer_reviews', 'location_id', 'foreign', location_id,
        location_id NOT IN (SELECT location_id FROM locations) FROM customer_reviews
    UNION ALL SELECT 'order_items', 'order_id', 'foreign', order_id,
        order_id NOT IN (SELECT order_id FROM pos_orders) FROM order_items
    UNION ALL SELECT 'order_items', 'item_id', 'foreign', item_id,
        item_id NOT IN (SELECT item_id FROM menu_items) FROM order_items
    UNION ALL SELECT 'pos_orders', 'payment_type_id', 'foreign', payment_type_id,
        payment_type_id NOT IN (SELECT code FROM lookups WHERE list_name = 'payment_type') FROM pos_orders
    UNION ALL SELECT 'inventory_transactions', 'inventory_item_id', 'foreign', inventory_item_id,
        inventory_item_id NOT IN (SELECT code FROM lookups WHERE list_name = 'inventory_item')
        FROM inventory_transactions
    UNION ALL SELECT 'menu_items', 'category_id', 'foreign', category_id,
        category_id NOT IN (SELECT code FROM lookups WHERE list_name = 'category') FROM menu_items
)
SELECT table_name, column_name, kind, count(*) AS checked_rows, count(*) - count(value) AS null_rows,
    count(DISTINCT value) FILTER (is_bad) AS bad_values, count(value) FILTER (is_bad) AS bad_rows
FROM checked
GROUP BY ALL
