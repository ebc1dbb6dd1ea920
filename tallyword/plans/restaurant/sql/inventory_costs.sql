SELECT location_id, date_trunc('month', transaction_date)::DATE AS month, detail AS inventory_category,
    sum(t.total_cost) AS total_cost, sum(quantity) AS total_quantity, avg(unit_cost) AS avg_unit_cost
FROM inventory_transactions t
JOIN lookups ON code = inventory_item_id AND list_name = 'inventory_item'
WHERE transaction_type = 'Purchase'
GROUP BY ALL
