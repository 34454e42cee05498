WITH applied AS (
    SELECT DISTINCT * FROM demographics_changes
    WHERE participant_id IS NOT NULL
      AND (op IN ('INSERT', 'UPDATE') AND new_row IS NOT NULL OR op = 'DELETE' AND NOT via_view)
),
latest AS (
    SELECT * FROM applied QUALIFY change_id = max(change_id) OVER (PARTITION BY participant_id)
),
written AS (
    SELECT participant_id, new_row.* FROM latest WHERE op <> 'DELETE'
    EXCEPT SELECT * FROM demographics
)
SELECT participant_id,
       if(participant_id IN (SELECT participant_id FROM demographics), 'UPDATE', 'INSERT') AS op,
       * EXCLUDE (participant_id)
FROM written
UNION ALL BY NAME
SELECT participant_id, op FROM latest SEMI JOIN demographics USING (participant_id)
WHERE op = 'DELETE'
