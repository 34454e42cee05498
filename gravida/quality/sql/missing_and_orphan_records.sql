WITH ids (table_name, participant_id) AS (
    SELECT 'body_compositions', participant_id FROM body_compositions
    UNION ALL SELECT 'biomarkers', participant_id FROM biomarkers
    UNION ALL SELECT 'glucose_tests', participant_id FROM glucose_tests
    UNION ALL SELECT 'documentation_track', participant_id FROM documentation_track
    UNION ALL SELECT 'pregnancy_info', participant_id FROM pregnancy_info
    UNION ALL SELECT 'kidney_function', participant_id FROM kidney_function
    UNION ALL SELECT 'vital_signs', participant_id FROM vital_signs
    UNION ALL SELECT 'maternal_health_info', participant_id FROM maternal_health_info
    UNION ALL SELECT 'infant_outcomes', participant_id FROM infant_outcomes
    UNION ALL SELECT 'screening', participant_id FROM screening
),
expected (table_name, participant_id) AS (
    SELECT unnest(['body_compositions', 'biomarkers', 'glucose_tests', 'documentation_track',
                   'pregnancy_info', 'kidney_function', 'vital_signs', 'maternal_health_info',
                   'infant_outcomes', 'screening']),
           participant_id
    FROM demographics
)
SELECT table_name, participant_id, 'orphan' AS problem, count(*) AS row_count
FROM ids ANTI JOIN demographics USING (participant_id)
GROUP BY table_name, participant_id
UNION ALL
SELECT *, 'missing', 0 FROM expected ANTI JOIN ids USING (table_name, participant_id)
