SELECT dayofweek(order_date)::INTEGER AS day_of_week, dayname(order_date) AS day_name, location_id,
    count(*) AS order_count, sum(total_amount) AS total_revenue, avg(total_amount) AS avg_order_value
FROM pos_orders
WHERE status = 'Completed' AND order_date >= DATE '2024-10-22'
GROUP BY ALL
ORDER BY day_of_week
