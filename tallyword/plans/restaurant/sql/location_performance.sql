WITH figures AS (
    SELECT location_id, count(DISTINCT order_id) AS total_orders, sum(total_amount) AS total_revenue,
        avg(total_amount) AS avg_order_value, sum(total_amount) / count(DISTINCT order_date) AS avg_daily_revenue,
        count(DISTINCT customer_phone) AS unique_customers
    FROM pos_orders
    WHERE status = 'Completed' AND order_date >= DATE '2024-12-20'
    GROUP BY ALL
)
SELECT location_id, location_name, city, state, figures.* EXCLUDE (location_id),
    (DATE '2025-01-20' - opened_date)::INTEGER AS days_open
FROM locations
JOIN figures USING (location_id)
