WITH checked(table_name, column_name, bad_value, allowed, all_rows) AS (
    SELECT 'pos_orders', 'status', status, ['Completed', 'Cancelled', 'Refunded'], count(*) OVER () FROM pos_orders
    UNION ALL SELECT 'pos_orders', 'order_type', order_type, ['Dine-in', 'Takeout', 'Delivery', 'Catering'],
        count(*) OVER () FROM pos_orders
    UNION ALL SELECT 'inventory_transactions', 'transaction_type', transaction_type,
        ['Purchase', 'Usage', 'Waste', 'Adjustment'], count(*) OVER () FROM inventory_transactions
    UNION ALL SELECT 'customer_reviews', 'sentiment', sentiment, ['Positive', 'Negative', 'Neutral'],
        count(*) OVER () FROM customer_reviews
)
SELECT table_name, column_name, bad_value, count(*) AS bad_rows,
    (round(count(*) * 10000 / max(all_rows)) / 100)::DECIMAL(38, 2) AS bad_percentage
FROM checked
WHERE bad_value IS NULL OR NOT list_contains(allowed, bad_value)
GROUP BY ALL
