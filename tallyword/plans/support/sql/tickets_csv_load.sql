SELECT source_file, f[1] AS ticket_id, f[2] AS customer_name, f[3] AS customer_email, f[4] AS service_type,
    f[5] AS request, f[6] AS contact_preference
FROM {{csv_records}}
WHERE source_file LIKE 'tickets/%' AND len(f) = 6
    AND greatest(0, length(f[1]), length(f[2]), length(f[3]), length(f[4]), length(f[6])) <= 60
