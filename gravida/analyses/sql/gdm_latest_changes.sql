WITH applied AS (
    SELECT DISTINCT * FROM demographics_changes
    WHERE participant_id IS NOT NULL
      AND (op IN ('INSERT', 'UPDATE') AND new_row IS NOT NULL OR op = 'DELETE' AND NOT via_view)
)
SELECT participant_id,
       row_number() OVER (PARTITION BY participant_id ORDER BY change_id DESC)::INTEGER AS recency,
       change_id, op, changed_at,
       if(op = 'DELETE', old_row, new_row).bmi_kgm2_v1 AS bmi_kgm2_v1,
       if(op = 'DELETE', old_row, new_row).medications AS medications
FROM applied
WHERE participant_id IN (SELECT participant_id FROM glucose_tests WHERE diagnosed_gdm = 1)
QUALIFY recency <= 3
