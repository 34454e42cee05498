WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(nullif(text, ''), chr(10)) AS parts FROM documents)
),
filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(13)) AS content,
           len(regexp_extract_all(regexp_replace(
               line,
               '[\x{e00}-\x{eff}\x{1000}-\x{109f}\x{1780}-\x{17ff}\x{3040}-\x{30ff}'
                   || '\x{3400}-\x{9fff}\x{20000}-\x{3ffff}]',
               'x ', 'g'
           ), '[^ \t\r]+')) AS words
    FROM lines
    WHERE content <> ''
),
onwards AS (
    SELECT doc_id, list(number) OVER downwards AS numbers, list(words) OVER downwards AS counts,
           list(content) OVER downwards AS contents
    FROM filled
    WINDOW downwards AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
),
runs AS (
    SELECT doc_id, numbers[1] AS first, numbers[size] AS last, contents[1:size] AS run,
           list_sum(counts[1:size]) AS words
    FROM (SELECT *, unnest(generate_series(1, len(numbers))) AS size FROM onwards)
),
deleted AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first, last)) AS number, true AS gone
    FROM (
        FROM runs
        QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first) > 1
            AND (len(run) = 3 OR words * (count(*) OVER (PARTITION BY run) - 1) >= 10)
    )
)
SELECT doc_id, count(line) AS n_lines, count(gone) AS n_lines_removed,
       coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), left(text, 0))
           AS text
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN deleted USING (doc_id, number)
GROUP BY doc_id, documents.text
