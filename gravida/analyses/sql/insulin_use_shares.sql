WITH counts AS (
    SELECT nullif(count(*) FILTER (diagnosed_gdm = 1), 0) AS cases,
           count(*) FILTER (diagnosed_gdm = 1 AND insulin_metformin ILIKE '%insulin%') AS mentions,
           count(*) FILTER (insulin_metformin = 'Insulin') AS plain,
           count(*) FILTER (left(insulin_metformin, 1) IN ('i', 'I')) AS initial_i_count
    FROM glucose_tests
)
SELECT round((100 * mentions / cases)::DECIMAL(38, 9), 2)::DOUBLE AS any_insulin_pct,
       round((100 * plain / cases)::DECIMAL(38, 9))::BIGINT AS insulin_only_pct,
       initial_i_count
FROM counts
