WITH dated AS (
    SELECT *, date_trunc('month', order_date)::DATE AS month FROM pos_orders
), lost AS (
    SELECT location_id, month, count(*) AS cancelled_count, sum(total_amount) AS potential_revenue_lost
    FROM dated
    WHERE status IN ('Cancelled', 'Refunded')
    GROUP BY ALL
)
SELECT lost.*, (round(cancelled_count * 10000 / placed) / 100)::DECIMAL(38, 2) AS cancellation_rate
FROM lost
LEFT JOIN (SELECT location_id, month, count(*) AS placed FROM dated GROUP BY ALL) USING (location_id, month)
