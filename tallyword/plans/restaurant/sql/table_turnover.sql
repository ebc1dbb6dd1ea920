SELECT location_id, table_number, order_date AS date, count(*) AS times_used, avg(total_amount) AS avg_revenue_per_use
FROM pos_orders
WHERE status = 'Completed' AND order_type = 'Dine-in' AND table_number IS NOT NULL AND order_date >= DATE '2024-12-21'
GROUP BY ALL
