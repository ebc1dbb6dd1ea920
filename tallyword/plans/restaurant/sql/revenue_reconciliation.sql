WITH sold AS (
    SELECT order_id, coalesce(sum(line_total), 0) AS lined, sum(line_total) FILTER (is_voided) AS voided
    FROM order_items
    GROUP BY order_id
), placed AS (
    SELECT location_id, date_trunc('month', order_date)::DATE AS month, lined, voided,
        coalesce(subtotal, 0) AS goods, coalesce(total_amount, 0) AS total,
        coalesce(tax_amount, 0) + coalesce(tip_amount, 0) - coalesce(discount_amount, 0) AS charges
    FROM pos_orders LEFT JOIN sold USING (order_id)
    WHERE status = 'Completed'
)
SELECT location_id, month, count(*) AS order_count,
    count(*) FILTER (lined IS DISTINCT FROM goods OR total <> goods + charges) AS mismatched_orders,
    sum(total) AS order_revenue,
    coalesce(sum(lined), 0) AS line_revenue,
    coalesce(sum(voided), 0) AS voided_amount,
    sum(charges) AS net_charges,
    coalesce(sum(goods) FILTER (lined IS NULL), 0) AS unlined_amount,
    coalesce(sum(goods - lined), 0) AS line_gap,
    sum(total - goods - charges) AS total_gap
FROM placed
GROUP BY location_id, month
