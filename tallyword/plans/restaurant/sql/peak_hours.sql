SELECT order_time // 3600 AS hour_of_day, location_id, count(*) AS order_count,
    sum(total_amount) AS hourly_revenue, avg(total_amount) AS avg_order_value
FROM pos_orders
WHERE status = 'Completed' AND order_date >= DATE '2024-12-21'
GROUP BY ALL
ORDER BY hour_of_day
