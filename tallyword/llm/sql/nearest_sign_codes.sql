-- The ten embeddings whose signs differ least from those of every twentieth one.
WITH codes AS (
    SELECT vec_id, list_transform(embedding, lambda x: coalesce(x > 0 AND NOT isnan(x), false)) AS signs
    FROM embeddings
    WHERE len(embedding) > 0
),
distances AS (
    SELECT asked.vec_id AS query_id,
           other.vec_id,
           len(list_filter(
               list_zip(asked.signs, other.signs), lambda pair: coalesce(pair[1], false) <> coalesce(pair[2], false)
           )) AS distance
    FROM codes AS asked, codes AS other
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id)::INT AS rank, vec_id,
       distance::INT AS distance
FROM distances
QUALIFY rank <= 10
