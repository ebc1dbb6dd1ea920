WITH compared AS (
    SELECT *,
        if(vendor_name IS NULL OR invoice_number IS NULL, NULL, nullif(first(file_name) OVER billing, file_name))
            AS same_as,
        total_amount IS NOT DISTINCT FROM first(total_amount) OVER billing AS same_total,
        coalesce(invoice_number, vendor_name, invoice_date::VARCHAR, total_amount::VARCHAR) IS NOT NULL AS readable
    FROM {{invoice_details}}
    WINDOW billing AS (PARTITION BY lower(vendor_name), invoice_number ORDER BY file_name)
), checked AS (
    SELECT file_name, unnest([
        if(readable, NULL, 'unreadable'),
        if(readable AND invoice_number IS NULL, 'no invoice_number', NULL),
        if(readable AND invoice_date IS NULL, 'no invoice_date', NULL),
        if(readable AND total_amount IS NULL, 'no total_amount', NULL),
        if(readable AND vendor_name IS NULL, 'no vendor_name', NULL),
        if(due_date < invoice_date, 'due before its date', NULL),
        if(abs(line_sum) > abs(total_amount), 'lines exceed the total', NULL),
        if(same_as IS NULL, NULL, if(same_total, 'billed twice', 'number reused'))
    ]) AS problem, same_as
    FROM compared
)
SELECT * FROM checked WHERE problem IS NOT NULL
