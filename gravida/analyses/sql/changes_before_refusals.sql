WITH changes AS (
    SELECT DISTINCT change_id, participant_id, op, changed_at,
        CASE WHEN op IS NULL OR op NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'unknown_operation'
             WHEN participant_id IS NULL THEN 'missing_participant_id'
             WHEN op = 'DELETE' AND via_view THEN 'delete_through_view'
             WHEN op <> 'DELETE' AND new_row IS NULL THEN 'missing_new_row' END AS reason
    FROM demographics_changes
)
SELECT refused.change_id, refused.participant_id, refused.reason, earlier.*
FROM changes AS refused
LEFT JOIN LATERAL (
    SELECT row_number() OVER (ORDER BY applied.change_id DESC)::INTEGER AS recency,
           applied.change_id AS earlier_change_id, applied.op AS earlier_op,
           applied.changed_at AS earlier_changed_at
    FROM changes AS applied
    WHERE applied.reason IS NULL
      AND applied.participant_id = refused.participant_id AND applied.change_id < refused.change_id
    QUALIFY recency <= 3
) AS earlier ON true
WHERE refused.reason IS NOT NULL
