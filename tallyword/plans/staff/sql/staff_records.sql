SELECT if(last_modified < TIMESTAMP '2024-10-01', 1, 2) AS load_number, f[1] AS first_name, f[2] AS last_name,
    f[3] AS department, f[4] AS job_title, try_cast(f[5] AS DECIMAL(10, 2)) AS salary,
    try_cast(f[6] AS DATE) AS joining_date, f[7] AS location, f[8] AS email
FROM {{csv_records}}
WHERE source_file LIKE 'staff/%' AND len(f) = 8 AND f[6] IS NOT DISTINCT FROM strftime(joining_date, '%Y-%m-%d')
    AND regexp_full_match(f[5], '\d{1,8}(\.\d\d)?') IS NOT FALSE
