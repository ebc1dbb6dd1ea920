SELECT 'ORDERS' AS table_name, count(*) AS row_count, min(order_date) AS earliest_date, max(order_date) AS latest_date,
    sum(total_amount) AS total_revenue
FROM pos_orders
UNION ALL
SELECT 'ORDER_ITEMS', count(*), NULL, NULL, sum(line_total) FROM order_items
UNION ALL
SELECT 'EMPLOYEE_SCHEDULES', count(*), min(shift_date), max(shift_date), sum(labor_cost) FROM employee_schedules
UNION ALL
SELECT 'CUSTOMER_REVIEWS', count(*), min(review_date), max(review_date), NULL FROM customer_reviews
