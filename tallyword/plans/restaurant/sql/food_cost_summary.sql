SELECT location_id, date_trunc('month', order_date)::DATE AS month,
    sum(line_total) AS total_revenue, sum(cost) AS total_cogs,
    (round(sum(cost) * 1000000 / nullif(sum(line_total) * 100, 0)) / 100)::DECIMAL(38, 2) AS food_cost_percentage
FROM {{sold_lines}}
GROUP BY ALL
