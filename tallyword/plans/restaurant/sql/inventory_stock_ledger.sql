WITH days AS (
    SELECT location_id, inventory_item_id, transaction_date,
        coalesce(sum(quantity) FILTER (transaction_type = 'Purchase'), 0) AS purchased,
        coalesce(sum(quantity) FILTER (transaction_type = 'Usage'), 0) AS used,
        coalesce(sum(quantity) FILTER (transaction_type = 'Waste'), 0) AS wasted,
        coalesce(sum(quantity) FILTER (transaction_type = 'Adjustment'), 0) AS adjusted,
        coalesce(sum(total_cost) FILTER (transaction_type = 'Waste'), 0) AS waste_cost
    FROM inventory_transactions
    WHERE location_id NOTNULL AND inventory_item_id NOTNULL AND transaction_date NOTNULL
        AND transaction_type IN ('Purchase', 'Usage', 'Waste', 'Adjustment')
    GROUP BY ALL
)
SELECT location_id, inventory_item_id, transaction_date,
    coalesce(sum(purchased + adjusted - used - wasted) OVER (item ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
        AS opening_quantity,
    purchased, used, wasted, adjusted,
    sum(purchased + adjusted - used - wasted) OVER item AS closing_quantity,
    waste_cost
FROM days
WINDOW item AS (PARTITION BY location_id, inventory_item_id ORDER BY transaction_date)
