SELECT file_name, invoice_number, invoice_date, total_amount, vendor_name
FROM {{invoice_details}}
