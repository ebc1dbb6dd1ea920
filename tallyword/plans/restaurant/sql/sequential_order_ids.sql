SELECT printf('ORD%08d', row_number() OVER (ORDER BY order_date, location_id, order_number, order_id)) AS new_order_id,
    order_date, location_id, order_number, order_id
FROM pos_orders
