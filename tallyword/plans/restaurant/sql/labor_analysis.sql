WITH labor AS (
    SELECT shift_date, location_id, sum(labor_cost) AS wages, sum(hours_worked) AS hours,
        count(DISTINCT employee_id) AS people
    FROM employee_schedules
    GROUP BY ALL
), sales AS (
    SELECT order_date AS shift_date, location_id, sum(total_amount) AS takings
    FROM pos_orders
    WHERE status = 'Completed'
    GROUP BY ALL
)
SELECT shift_date AS date, location_id, wages AS total_labor_cost, hours AS total_hours_worked,
    coalesce(takings, 0) AS daily_revenue,
    if(takings > 0, round(wages * 1000000 / (takings * 100)) / 100, 0)::DECIMAL(38, 2) AS labor_cost_percentage,
    people AS employees_scheduled
FROM labor
LEFT JOIN sales USING (shift_date, location_id)
