SELECT source_file, try_cast(f[1] AS DATE) AS date_created, f[2] AS language, f[3] AS country, f[4] AS product,
    f[5] AS category, f[6] AS damage_type, f[7] AS transcript
FROM {{csv_records}}
WHERE source_file LIKE 'calls/%' AND len(f) = 7 AND f[1] IS NOT DISTINCT FROM strftime(date_created, '%Y-%m-%d')
    AND greatest(0, length(f[2]), length(f[3]), length(f[4]), length(f[5])) <= 60 AND ifnull(length(f[6]), 0) <= 90
