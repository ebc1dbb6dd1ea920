WITH postings AS {{listing_search_index}}, wanted AS (
    SELECT DISTINCT code, detail, extra, lower(unnest(regexp_extract_all(name, '[\pL\pN]+'))) AS term
    FROM lookups
    WHERE list_name = 'search'
), weighted AS (
    SELECT *, (SELECT count(DISTINCT listing_id) FROM postings) AS listings,
        (SELECT sum(term_count) / count(DISTINCT listing_id) FROM postings) AS mean_length
    FROM postings
), scored AS (
    SELECT code AS search_id, listing_id, room_type, price, cancellation_policy,
        sum(ln(1 + (listings - listings_with_term + 0.5) / (listings_with_term + 0.5)) * 2.2 * term_count
            / (term_count + 1.2 * (0.25 + 0.75 * listing_length / mean_length))) AS score
    FROM wanted
    JOIN weighted USING (term)
    JOIN {{current_listings}} USING (listing_id)
    WHERE (detail IS NULL OR detail = room_type) AND (extra IS NULL OR list_contains(amenities, extra))
    GROUP BY ALL
)
SELECT search_id,
    (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, listing_id))::INTEGER AS hit_rank,
    listing_id, score, room_type, price, cancellation_policy
FROM scored
QUALIFY hit_rank <= 10
