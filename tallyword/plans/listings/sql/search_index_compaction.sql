WITH latest AS (
    SELECT listing_id, max(change_id) AS change_id, arg_max(is_deleted, change_id) AS is_deleted
    FROM listing_changes
    GROUP BY listing_id
), postings AS (
    SELECT listing_id, count(*) AS terms
    FROM {{listing_search_index}}
    GROUP BY listing_id
)
SELECT listing_id, change_id, is_deleted, coalesce(terms, 0) AS stored_postings
FROM latest
LEFT JOIN postings USING (listing_id)
