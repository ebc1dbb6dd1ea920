WITH labor AS (
    SELECT location_id, date_trunc('month', shift_date)::DATE AS month, sum(labor_cost) AS wages
    FROM employee_schedules
    GROUP BY ALL
)
SELECT location_id, month, total_revenue, total_cogs AS food_cost, food_cost_percentage, wages AS labor_cost,
    (round(wages * 1000000 / nullif(total_revenue * 100, 0)) / 100)::DECIMAL(38, 2) AS labor_cost_percentage,
    total_cogs + wages AS prime_cost,
    (round(prime_cost * 1000000 / nullif(total_revenue * 100, 0)) / 100)::DECIMAL(38, 2) AS prime_cost_percentage
FROM {{food_cost_summary}} food
LEFT JOIN labor USING (location_id, month)
