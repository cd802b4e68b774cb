-- DuckDB: each document's log10 probability under the add-one word frequencies of the training documents.
WITH numbered AS (
    SELECT row_number() OVER () AS row_no, doc_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
        flatten([[(ascii(digit) >> place) & 1 FOR place IN range(8)] FOR digit IN string_split(doc_id::VARCHAR, '')]) AS bits,
        -- CRC-32, bit by bit.
        list_reduce(bits, lambda crc, b: xor(crc >> 1, xor(crc & 1, b) * 3988292384), 4294967295) AS register,
        coalesce(xor(register, 4294967295) % 7 = 2, false) AS held_out
    FROM documents
), tokens AS (
    SELECT row_no, doc_id, held_out, unnest(list_append(regexp_extract_all(lowered, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM numbered
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
    (SELECT sum(n) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(n, 0) + 1) / (SELECT sum(n) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY row_no, doc_id, held_out
