WITH loaded(table_name, id, is_new) AS (
    SELECT 'ORDERS', order_id, (order_date >= DATE '2024-12-21') IS TRUE FROM pos_orders
    UNION ALL
    SELECT 'ORDER_ITEMS', order_item_id,
        (order_id IN (SELECT order_id FROM pos_orders WHERE order_date >= DATE '2024-12-21')) IS TRUE
    FROM order_items
), marked AS (
    SELECT *, count(DISTINCT is_new) OVER (PARTITION BY table_name, id) = 2 AS is_reused FROM loaded
)
SELECT table_name, count(*) FILTER (NOT is_new) AS rows_before, count(*) FILTER (is_new) AS rows_added,
    count(is_new) AS rows_after, count(DISTINCT id) FILTER (is_reused) AS reused_ids
FROM (VALUES ('ORDERS'), ('ORDER_ITEMS')) AS names(table_name)
LEFT JOIN marked USING (table_name)
GROUP BY ALL
