WITH members AS (
    SELECT event_type, unnest(json_keys(props)) AS json_key, unnest(json_extract(props, '$.*'))::VARCHAR AS value
    FROM (SELECT event_type, if(json_valid(props), props, NULL) AS props FROM events)
    WHERE json_type(props) = 'OBJECT' AND list_unique(json_keys(props)) = len(json_keys(props))
), numbers AS (
    SELECT *, try_cast(regexp_extract(value, '^-?\d{1,9}$') AS BIGINT) AS number FROM members
)
SELECT event_type, json_key, count(*) AS event_count, count(number) AS integer_count, sum(number)::BIGINT AS integer_sum
FROM numbers
GROUP BY ALL
