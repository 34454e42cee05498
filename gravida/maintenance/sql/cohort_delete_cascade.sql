WITH applied AS (
    SELECT DISTINCT * FROM demographics_changes
    WHERE participant_id IS NOT NULL
      AND (op IN ('INSERT', 'UPDATE') AND new_row IS NOT NULL OR op = 'DELETE' AND NOT via_view)
),
deleted AS (
    SELECT participant_id AS gone FROM applied GROUP BY ALL HAVING max_by(op, change_id) = 'DELETE'
),
tables (table_name, ids) AS (
    SELECT 'demographics', list(participant_id) FROM demographics
    UNION ALL SELECT 'body_compositions', list(participant_id) FROM body_compositions
    UNION ALL SELECT 'biomarkers', list(participant_id) FROM biomarkers
    UNION ALL SELECT 'glucose_tests', list(participant_id) FROM glucose_tests
    UNION ALL SELECT 'documentation_track', list(participant_id) FROM documentation_track
    UNION ALL SELECT 'pregnancy_info', list(participant_id) FROM pregnancy_info
    UNION ALL SELECT 'kidney_function', list(participant_id) FROM kidney_function
    UNION ALL SELECT 'vital_signs', list(participant_id) FROM vital_signs
    UNION ALL SELECT 'maternal_health_info', list(participant_id) FROM maternal_health_info
    UNION ALL SELECT 'infant_outcomes', list(participant_id) FROM infant_outcomes
    UNION ALL SELECT 'screening', list(participant_id) FROM screening
)
SELECT table_name, count(gone) AS removed_rows, count(DISTINCT gone) AS removed_participants,
       count(id) - removed_rows AS remaining_rows,
       count(DISTINCT id) - removed_participants AS remaining_participants
FROM (SELECT table_name, unnest(list_append(ids, NULL)) AS id FROM tables)
LEFT JOIN deleted ON id = gone
GROUP BY table_name
