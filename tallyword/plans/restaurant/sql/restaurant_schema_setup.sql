WITH entries(table_name, row_id, row_name, is_active, name_limit) AS (
    SELECT 'locations', location_id, location_name, is_active, 200 FROM locations
    UNION ALL SELECT 'menu_items', item_id, item_name, is_active, 200 FROM menu_items
    UNION ALL SELECT 'categories', code, name, true, 100 FROM lookups WHERE list_name = 'category'
    UNION ALL SELECT 'payment_types', code, name, NULL, 50 FROM lookups WHERE list_name = 'payment_type'
    UNION ALL SELECT 'inventory_items', code, name, NULL, 200 FROM lookups WHERE list_name = 'inventory_item'
)
SELECT * EXCLUDE (name_limit)
FROM entries
WHERE length(row_id) <= 50 AND ifnull(length(row_name), 0) <= name_limit
