WITH mix AS (
    SELECT location_id, order_type, count(*) AS order_count, sum(total_amount) AS total_revenue,
        (round(sum(total_amount) * 100 / nullif(count(total_amount), 0)) / 100)::DECIMAL(38, 2) AS avg_order_value
    FROM pos_orders
    WHERE status = 'Completed' AND order_date >= DATE '2024-12-20'
    GROUP BY ALL
)
SELECT *, (round(order_count * 10000 / sum(order_count) OVER (PARTITION BY location_id)) / 100)::DECIMAL(38, 2)
    AS percentage_of_orders
FROM mix
