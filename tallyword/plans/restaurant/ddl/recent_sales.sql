-- The lines of the last months' completed orders, each counted for every order that bears its id. Three views build on
-- this. Orders and lines lie in the same buckets, so they meet without a shuffle, and no other line goes further.
WITH placed AS (
    SELECT order_id, count(*) AS order_rows, min(order_date) AS first_date, max(order_date) AS last_date
    FROM raw_data.orders
    WHERE status = 'Completed' AND analytics.is_since(order_date, order_month, add_months($as_of, -$months))
    GROUP BY order_id
)
SELECT /*+ SHUFFLE_HASH(placed) */ order_id, sold.item_name, category_id, first_date, last_date,
    quantity * order_rows AS units, line_total * order_rows AS revenue, quantity * unit_cost * order_rows AS cogs,
    unit_price * order_rows AS prices, if(unit_price IS NULL, 0, order_rows) AS priced_lines
FROM raw_data.order_items AS sold JOIN placed USING (order_id) LEFT JOIN raw_data.menu_items USING (item_id)
