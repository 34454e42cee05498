WITH ids (table_name, participant_id) AS (
    SELECT 'demographics', participant_id FROM demographics
    UNION ALL SELECT 'body_compositions', participant_id FROM body_compositions
    UNION ALL SELECT 'biomarkers', participant_id FROM biomarkers
    UNION ALL SELECT 'glucose_tests', participant_id FROM glucose_tests
    UNION ALL SELECT 'documentation_track', participant_id FROM documentation_track
    UNION ALL SELECT 'pregnancy_info', participant_id FROM pregnancy_info
    UNION ALL SELECT 'kidney_function', participant_id FROM kidney_function
    UNION ALL SELECT 'vital_signs', participant_id FROM vital_signs
    UNION ALL SELECT 'maternal_health_info', participant_id FROM maternal_health_info
    UNION ALL SELECT 'infant_outcomes', participant_id FROM infant_outcomes
    UNION ALL SELECT 'screening', participant_id FROM screening
    UNION ALL SELECT 'demographics_changes', participant_id FROM demographics_changes
),
names (table_name) AS (
    SELECT unnest(['demographics', 'body_compositions', 'biomarkers', 'glucose_tests',
                   'documentation_track', 'pregnancy_info', 'kidney_function', 'vital_signs',
                   'maternal_health_info', 'infant_outcomes', 'screening',
                   'demographics_changes'])
)
SELECT table_name, column_index::INT AS column_position, count(ids.table_name) AS row_count,
       count(DISTINCT participant_id) AS distinct_keys,
       count(ids.table_name) - count(participant_id) AS null_keys
FROM names JOIN duckdb_columns() USING (table_name) LEFT JOIN ids USING (table_name)
WHERE column_name = 'participant_id'
GROUP BY ALL
