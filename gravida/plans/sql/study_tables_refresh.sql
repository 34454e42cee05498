WITH applied AS (
    SELECT DISTINCT * FROM demographics_changes
    WHERE participant_id IS NOT NULL
      AND (op IN ('INSERT', 'UPDATE') AND new_row IS NOT NULL OR op = 'DELETE' AND NOT via_view)
),
latest AS (
    SELECT * FROM applied QUALIFY change_id = max(change_id) OVER (PARTITION BY participant_id)
),
merged AS (
    SELECT participant_id FROM demographics ANTI JOIN latest USING (participant_id)
    UNION ALL SELECT participant_id FROM latest WHERE op <> 'DELETE'
),
weights AS (
    SELECT DISTINCT participant_id, birth_weight FROM infant_outcomes
    WHERE birth_weight >= 0 AND birth_weight < 6
)
SELECT 'body_compositions' AS output_name, count(*) AS row_count,
       count(DISTINCT participant_id) AS participant_count
FROM (SELECT DISTINCT * FROM body_compositions)
UNION ALL SELECT 'demographics', count(*), count(DISTINCT participant_id) FROM merged
UNION ALL SELECT 'demographics_audit', count(*), count(DISTINCT participant_id) FROM applied
UNION ALL SELECT 'glucose_tests', count(*), count(DISTINCT participant_id) FROM glucose_tests
UNION ALL SELECT 'gdm_patients_list', count(*), count(DISTINCT participant_id) FROM glucose_tests
          WHERE diagnosed_gdm = 1
UNION ALL SELECT 'map_analysis', count(*), count(DISTINCT participant_id) FROM vital_signs
          WHERE COLUMNS('_bp_') IS NOT NULL
UNION ALL SELECT 'birth_weight_bands', count(*), count(DISTINCT participant_id) FROM weights
UNION ALL SELECT 'infant_outcomes_copy', count(*), count(DISTINCT participant_id)
          FROM infant_outcomes
