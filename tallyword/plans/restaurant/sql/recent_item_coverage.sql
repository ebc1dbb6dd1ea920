SELECT 'all' AS scope, count(*) AS line_count, count(DISTINCT order_id) AS distinct_orders
FROM order_items
UNION ALL
SELECT 'recent', count(*), count(DISTINCT order_id)
FROM order_items
SEMI JOIN (FROM pos_orders WHERE order_date >= DATE '2024-12-21') USING (order_id)
