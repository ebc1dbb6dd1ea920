SELECT category_name, category_id, count(DISTINCT order_id) AS orders_with_category,
    sum(quantity)::BIGINT AS total_items_sold, sum(line_total) AS total_revenue, sum(cost) AS total_cost,
    sum(line_total) - sum(cost) AS gross_profit,
    (round(gross_profit * 1000000 / nullif(total_revenue * 100, 0)) / 100)::DECIMAL(38, 2) AS profit_margin_percentage
FROM {{sold_lines}}
WHERE order_date >= DATE '2024-12-20' AND known_category
GROUP BY category_name, category_id
ORDER BY total_revenue DESC
