WITH paid AS (
    SELECT payment_type_id, name AS payment_type_name, count(*) AS transaction_count,
        sum(o.total_amount) AS total_amount, avg(o.total_amount) AS avg_transaction_value
    FROM pos_orders o
    JOIN lookups ON code = payment_type_id AND list_name = 'payment_type'
    WHERE status = 'Completed' AND order_date >= DATE '2024-12-20'
    GROUP BY ALL
)
SELECT *, (round(transaction_count * 10000 / sum(transaction_count) OVER ()) / 100)::DECIMAL(38, 2)
    AS percentage_of_transactions
FROM paid
