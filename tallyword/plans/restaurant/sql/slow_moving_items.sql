SELECT item_name, category_id, category_name, sum(quantity)::BIGINT AS total_sold,
    sum(line_total) AS total_revenue, count(DISTINCT order_id) AS num_orders,
    (max(order_date) - min(order_date))::INTEGER AS days_active
FROM {{sold_lines}}
WHERE order_date >= DATE '2024-10-20'
GROUP BY ALL
HAVING sum(quantity) < 10
ORDER BY total_sold
