WITH applied AS (
    SELECT DISTINCT * FROM demographics_changes
    WHERE participant_id IS NOT NULL
      AND (op IN ('INSERT', 'UPDATE') AND new_row IS NOT NULL OR op = 'DELETE' AND NOT via_view)
),
checked AS (
    SELECT change_id, participant_id, op,
           coalesce(lag(op) OVER (PARTITION BY participant_id ORDER BY change_id) <> 'DELETE',
                    participant_id IN (SELECT participant_id FROM demographics)) AS is_duplicate
    FROM applied
)
SELECT change_id, participant_id, is_duplicate,
       if(is_duplicate, 'Duplicate participant_id already exist ' || participant_id, NULL) AS notice
FROM checked
WHERE op = 'INSERT'
