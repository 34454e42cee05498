WITH entries AS (
    SELECT participant_id, NULL AS change_id, medications FROM demographics
    UNION
    SELECT participant_id, change_id, new_row.medications FROM demographics_changes
    WHERE op IN ('INSERT', 'UPDATE') AND participant_id IS NOT NULL
),
firsts AS (
    SELECT * FROM entries
    WHERE medications IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY participant_id, medications ORDER BY change_id NULLS FIRST
    )
)
SELECT participant_id, string_agg(medications, '; ' ORDER BY change_id NULLS FIRST) AS medications,
       count(*) AS entry_count
FROM firsts
GROUP BY participant_id
