SELECT customer_phone, location_id, count(*) AS visit_count, sum(total_amount) AS lifetime_value,
    avg(total_amount) AS avg_order_value, min(order_date) AS first_visit, max(order_date) AS last_visit,
    (max(order_date) - min(order_date))::INTEGER AS customer_lifespan_days
FROM pos_orders
WHERE status = 'Completed' AND customer_phone IS NOT NULL
GROUP BY ALL
HAVING visit_count >= 2
ORDER BY lifetime_value DESC
