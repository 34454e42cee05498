WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents),
windows AS (
    SELECT doc_id, i, hex(data[i:i]) AS byte, data[i:i + 199] AS string
    FROM (SELECT *, unnest(generate_series(1, octet_length(data))) AS i FROM texts)
),
starts AS (
    SELECT doc_id, i, byte,
           octet_length(string) = 200 AND count(*) OVER (PARTITION BY md5_number(string)) > 1
               AS repeated
    FROM windows
),
bytes AS (
    SELECT doc_id, i, byte,
           bool_or(repeated) OVER (in_text ROWS 199 PRECEDING) AS removed,
           bool_or(repeated) OVER (in_text ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING) AS follows
    FROM starts
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY i)
)
SELECT doc_id, count(i) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND follows IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY i) FILTER (NOT removed), '')))
           AS kept_sha256
FROM documents LEFT JOIN bytes USING (doc_id)
GROUP BY doc_id
