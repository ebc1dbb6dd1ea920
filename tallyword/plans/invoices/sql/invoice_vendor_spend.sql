WITH invoiced AS (
    SELECT lower(vendor_name) AS vendor, date_trunc('month', invoice_date)::DATE AS month, count(*) AS invoice_count,
        ifnull(sum(total_amount), 0) AS invoiced_amount
    FROM (SELECT DISTINCT * EXCLUDE (file_name) FROM {{invoice_headers}})
    WHERE vendor_name IS NOT NULL AND invoice_date IS NOT NULL
    GROUP BY ALL
), purchased AS (
    SELECT lower(supplier_name) AS vendor, date_trunc('month', transaction_date)::DATE AS month, sum(total_cost) AS paid
    FROM inventory_transactions
    WHERE transaction_type = 'Purchase'
    GROUP BY ALL
)
SELECT invoiced.*, ifnull(paid, 0) AS purchased_amount, invoiced_amount - ifnull(paid, 0) AS difference
FROM invoiced
LEFT JOIN purchased USING (vendor, month)
