WITH applied AS (
    SELECT DISTINCT * FROM demographics_changes
    WHERE participant_id IS NOT NULL
      AND (op IN ('INSERT', 'UPDATE') AND new_row IS NOT NULL OR op = 'DELETE' AND NOT via_view)
),
latest AS (
    SELECT * FROM applied QUALIFY change_id = max(change_id) OVER (PARTITION BY participant_id)
)
SELECT *, NULL::BIGINT AS last_change_id FROM demographics ANTI JOIN latest USING (participant_id)
UNION ALL
SELECT participant_id, new_row.*, change_id FROM latest WHERE op <> 'DELETE'
