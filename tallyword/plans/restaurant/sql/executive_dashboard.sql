WITH sales AS (
    SELECT location_id, sum(total_amount) AS takings, count(DISTINCT order_id) AS orders, avg(total_amount) AS bill,
        count(DISTINCT customer_phone) AS customers
    FROM pos_orders
    WHERE status = 'Completed' AND order_date >= DATE '2025-01-01'
    GROUP BY ALL
), costs AS (
    FROM {{prime_cost}} WHERE month = DATE '2025-01-01'
), labor AS (
    SELECT location_id, avg(labor_cost_percentage) AS daily_share
    FROM {{labor_analysis}}
    WHERE date >= DATE '2025-01-01'
    GROUP BY ALL
)
SELECT location_id, locations.location_name, city, ifnull(takings, 0) AS mtd_revenue, ifnull(orders, 0) AS mtd_orders,
    ifnull(bill, 0) AS avg_order_value, ifnull(food_cost_percentage, 0) AS food_cost_pct,
    ifnull(daily_share, 0) AS labor_cost_pct, ifnull(prime_cost_percentage, 0) AS prime_cost_pct,
    ifnull(customers, 0) AS unique_customers, ifnull(opinions.avg_rating, 0) AS avg_rating,
    ifnull(positive_percentage, 0) AS positive_review_pct, (DATE '2025-01-20' - opened_date)::INTEGER AS days_open
FROM locations
LEFT JOIN sales USING (location_id)
LEFT JOIN costs USING (location_id)
LEFT JOIN labor USING (location_id)
LEFT JOIN {{review_summary}} opinions USING (location_id)
WHERE is_active
