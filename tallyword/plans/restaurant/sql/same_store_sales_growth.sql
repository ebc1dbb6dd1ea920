WITH months AS {{monthly_trends}}, shifted AS (
    SELECT location_id, (month + INTERVAL 1 MONTH)::DATE AS month, total_revenue AS earlier, total_orders
    FROM months
)
SELECT location_id, month, total_revenue AS current_revenue, earlier AS previous_month_revenue,
    (round((total_revenue - earlier) * 1000000 / nullif(earlier * 100, 0)) / 100)::DECIMAL(38, 2)
        AS mom_growth_percentage,
    months.total_orders AS current_orders, shifted.total_orders AS previous_orders
FROM months
LEFT JOIN shifted USING (location_id, month)
ORDER BY location_id, month DESC
