SELECT source_file, ifnull(loaded, 0) AS rows_loaded, records - rows_loaded AS rows_rejected
FROM (SELECT source_file, count(*) AS records FROM {{csv_records}} WHERE source_file LIKE 'tickets/%' GROUP BY ALL)
LEFT JOIN (SELECT source_file, count(*) AS loaded FROM {{tickets_csv_load}} GROUP BY ALL) USING (source_file)
