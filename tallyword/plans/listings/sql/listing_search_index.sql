WITH occurrences AS (
    SELECT listing_id, lower(unnest(regexp_extract_all(
        'summary description space ' || summary || ' ' || description || ' ' || space, '[\pL\pN]+'
    ))) AS term
    FROM {{current_listings}}
)
SELECT term, listing_id, count(*) AS term_count,
    (sum(count(*)) OVER (PARTITION BY listing_id))::BIGINT AS listing_length,
    count(*) OVER (PARTITION BY term) AS listings_with_term
FROM occurrences
GROUP BY term, listing_id
