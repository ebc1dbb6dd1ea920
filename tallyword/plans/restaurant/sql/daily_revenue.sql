SELECT location_id, order_date AS transaction_date, count(DISTINCT order_id) AS num_orders,
    sum(total_amount) AS daily_revenue, avg(total_amount) AS avg_order_value,
    sum(tip_amount) AS total_tips, sum(discount_amount) AS total_discounts
FROM pos_orders
WHERE status = 'Completed'
GROUP BY ALL
