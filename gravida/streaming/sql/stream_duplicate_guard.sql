WITH attempts AS (
    SELECT participant_id, count(DISTINCT change_id) AS attempt_count
    FROM demographics_changes
    WHERE op = 'INSERT' AND participant_id IS NOT NULL AND new_row IS NOT NULL
    GROUP BY ALL
)
SELECT participant_id, demographics.participant_id IS NOT NULL AS already_stored,
       if(already_stored, 0, 1)::BIGINT AS accepted_count,
       attempt_count - accepted_count AS duplicate_count
FROM attempts LEFT JOIN demographics USING (participant_id)
