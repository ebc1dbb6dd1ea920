SELECT listing_id, * EXCLUDE (listing_id, is_deleted)
FROM listing_changes
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY change_id DESC) = 1 AND NOT is_deleted
