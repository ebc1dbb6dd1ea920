SELECT location_id, calendar_date,
    (SELECT count(*) FROM pos_orders o WHERE o.location_id = days.location_id AND order_date = calendar_date)
        AS order_rows,
    (SELECT count(*) FROM employee_schedules s WHERE s.location_id = days.location_id AND shift_date = calendar_date)
        AS shift_rows
FROM (
    SELECT location_id, DATE '2025-01-20' - unnest(range(30))::INTEGER AS calendar_date FROM locations WHERE is_active
) days
