-- Line revenue and cost of goods per restaurant and month, for the completed orders of a period.
WITH placed AS (
    SELECT order_id, location_id, trunc(order_date, 'month') AS month, count(*) AS order_rows
    FROM raw_data.orders
    WHERE status = 'Completed' AND $period
    GROUP BY ALL
), sold AS (
    SELECT order_id, sum(line_total) AS revenue, sum(quantity * unit_cost) AS cogs
    FROM raw_data.order_items $narrowing
    GROUP BY order_id
)
SELECT location_id, month, sum(revenue * order_rows)::DECIMAL(38,2) AS total_revenue,
    sum(cogs * order_rows)::DECIMAL(38,2) AS total_cogs
FROM placed JOIN sold USING (order_id)
GROUP BY location_id, month
