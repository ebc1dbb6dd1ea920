WITH scoped AS (
    SELECT 'all' AS scope, * FROM pos_orders
    UNION ALL SELECT 'recent', * FROM pos_orders WHERE order_date >= DATE '2024-12-21'
    UNION ALL SELECT 'recent_completed', * FROM pos_orders WHERE order_date >= DATE '2024-12-21'
        AND status = 'Completed'
)
SELECT scope, count(order_id) AS total_orders, min(order_date) AS first_order, max(order_date) AS last_order,
    sum(total_amount) AS total_revenue,
    (round(sum(total_amount) * 100 / nullif(count(total_amount), 0)) / 100)::DECIMAL(38, 2) AS avg_order_value
FROM (VALUES ('all'), ('recent'), ('recent_completed')) scopes(scope)
LEFT JOIN scoped USING (scope)
GROUP BY scope
