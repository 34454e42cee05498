WITH sized AS (
    SELECT user_id, ts, event_id,
           coalesce(try_cast(value::VARCHAR AS DECIMAL(38, 2)), 0) AS size
    FROM events
),
steps AS (
    SELECT user_id, ts, size,
           row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS LAST, event_id, size)
               AS step_number
    FROM sized
    UNION ALL BY NAME
    SELECT DISTINCT user_id, 0 AS step_number FROM events
)
SELECT user_id, step_number, ts,
       (50 - coalesce(sum(size) OVER (PARTITION BY user_id ORDER BY step_number), 0))
           ::DECIMAL(38, 2) AS balance,
       -size AS reduced_by
FROM steps
