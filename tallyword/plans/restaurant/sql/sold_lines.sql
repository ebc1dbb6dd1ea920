-- Every pair of a completed order and a line with its id, with the dish's category.
SELECT o.order_id, o.location_id, o.order_date, i.item_name, i.quantity, i.unit_price, i.line_total,
    i.quantity * i.unit_cost::DECIMAL(24, 2) AS cost, m.category_id, c.name AS category_name,
    c.code IS NOT NULL AS known_category
FROM pos_orders o
JOIN order_items i ON i.order_id = o.order_id
LEFT JOIN menu_items m ON m.item_id = i.item_id
LEFT JOIN lookups c ON c.code = m.category_id AND c.list_name = 'category'
WHERE o.status = 'Completed'
