WITH days AS (
    SELECT edd_v1, count(*) AS due FROM pregnancy_info WHERE edd_v1 IS NOT NULL GROUP BY ALL
)
SELECT today.edd_v1, today.due AS due_count,
       coalesce(yesterday.due, 0) AS previous_day_count,
       today.due * (today.due - 1) // 2 AS same_day_pairs,
       today.due * previous_day_count AS consecutive_pairs,
       (sum(today.due) OVER (ORDER BY today.edd_v1))::BIGINT AS due_to_date
FROM days AS today LEFT JOIN days AS yesterday ON yesterday.edd_v1 = today.edd_v1 - 1
