SELECT product, damage_type, count(*) AS calls,
    count(*) FILTER (lower(en_transcript) LIKE '%refund%') AS refund_calls,
    count(*) FILTER (lower(en_transcript) LIKE '%replacement%') AS replacement_calls,
    (round(count(*) * 10000 / sum(count(*)) OVER (PARTITION BY product)) / 100)::DECIMAL(38, 2) AS percentage_of_product
FROM call_transcripts
JOIN {{translate_transcripts}} USING (call_id)
GROUP BY product, damage_type
