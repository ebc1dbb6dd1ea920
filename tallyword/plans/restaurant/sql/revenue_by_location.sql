SELECT 'all' AS period, location_id, count(*) AS num_orders, sum(total_amount) AS total_revenue,
    (round(sum(total_amount) * 100 / nullif(count(total_amount), 0)) / 100)::DECIMAL(38, 2) AS avg_order_value
FROM pos_orders
WHERE status = 'Completed'
GROUP BY location_id
UNION ALL
SELECT 'last_30_days', location_id, count(*), sum(total_amount), NULL
FROM pos_orders
WHERE status = 'Completed' AND order_date >= DATE '2024-12-21'
GROUP BY location_id
ORDER BY period, total_revenue DESC
