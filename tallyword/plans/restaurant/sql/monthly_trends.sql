SELECT location_id, date_trunc('month', order_date)::DATE AS month, count(DISTINCT order_id) AS total_orders,
    sum(total_amount) AS total_revenue, avg(total_amount) AS avg_order_value,
    sum(total_amount) / nullif(count(DISTINCT order_date), 0) AS avg_daily_revenue
FROM pos_orders
WHERE status = 'Completed'
GROUP BY ALL
ORDER BY location_id, month
