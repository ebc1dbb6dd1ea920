SELECT item_name, category_id, category_name, sum(quantity)::BIGINT AS total_sold,
    sum(line_total) AS total_revenue, sum(cost) AS total_cost, sum(line_total) - sum(cost) AS gross_profit,
    avg(unit_price) AS avg_price, count(DISTINCT order_id) AS num_orders
FROM {{sold_lines}}
WHERE order_date >= DATE '2024-12-20'
GROUP BY ALL
ORDER BY total_revenue DESC
