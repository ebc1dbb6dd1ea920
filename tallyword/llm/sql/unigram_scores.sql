-- Each document's score under add-one unigrams of the training folds. A space stands for the end of a text.
WITH id_bits AS (
    SELECT doc_id,
           flatten(list_transform(
               string_split(doc_id::VARCHAR, ''),
               lambda digit: list_transform(range(8), lambda place: (ascii(digit) >> place) & 1)
           )) AS bits
    FROM documents
),
-- The CRC-32 of the id, bit by bit. The constants are its start value and its polynomial.
folds AS (
    SELECT doc_id,
           xor(list_reduce(
               bits, lambda crc, next: xor(crc >> 1, (xor(crc, next) & 1) * 3988292384), 4294967295
           ), 4294967295) % 7 = 2 AS held_out
    FROM id_bits
),
tokens AS (
    SELECT doc_id, held_out, unnest(list_append(words, ' ')) AS token
    FROM {{lowered_words}} JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS size FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + size + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
