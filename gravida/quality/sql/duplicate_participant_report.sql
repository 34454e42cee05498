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
)
SELECT table_name, participant_id, count(*) AS duplicate_count
FROM ids
GROUP BY ALL
HAVING duplicate_count > 1
