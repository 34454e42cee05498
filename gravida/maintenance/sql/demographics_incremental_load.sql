WITH changes AS (
    SELECT DISTINCT change_id, participant_id, op,
           1 + (received_at >= '2025-03-01')::INT + (received_at >= '2025-05-01')::INT
             + (received_at >= '2025-07-01')::INT AS run,
           (participant_id IS NOT NULL
            AND (op IN ('INSERT', 'UPDATE') AND new_row IS NOT NULL
                 OR op = 'DELETE' AND NOT via_view)) IS TRUE AS applies
    FROM demographics_changes
),
applied AS (
    SELECT *, change_id < max(change_id) OVER (
        PARTITION BY participant_id ORDER BY run RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS stale
    FROM changes WHERE applies
),
steps AS (
    SELECT participant_id, run, change_id, op FROM applied
    UNION ALL SELECT participant_id, 0, NULL, 'GIVEN' FROM demographics
)
SELECT n::INT AS run_number,
       (SELECT count(*) FROM applied WHERE run = n) AS logged_count,
       (SELECT count(*) FROM changes WHERE run = n AND NOT applies) AS refused_count,
       (SELECT count(*) FROM applied WHERE run = n AND stale) AS stale_count,
       (SELECT count(*) FROM applied WHERE run <= n) AS audit_rows,
       (SELECT count(*) FROM (
            SELECT participant_id FROM steps WHERE run <= n
            GROUP BY ALL HAVING last(op ORDER BY change_id NULLS FIRST) <> 'DELETE'
       )) AS table_rows
FROM range(1, 5) AS runs (n)
