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
),
names (table_name) AS (
    SELECT unnest(['demographics', 'body_compositions', 'biomarkers', 'glucose_tests',
                   'documentation_track', 'pregnancy_info', 'kidney_function', 'vital_signs',
                   'maternal_health_info', 'infant_outcomes', 'screening'])
),
orphans AS (SELECT * FROM ids ANTI JOIN demographics USING (participant_id)),
stray_flags AS (
    SELECT count(*) FILTER (age_above_30 NOT IN (0, 1)) AS age_above_30,
           count(*) FILTER (alcohol_intake NOT IN (0, 1)) AS alcohol_intake,
           count(*) FILTER (family_history NOT IN (0, 1)) AS family_history,
           count(*) FILTER (highrisk NOT IN (0, 1)) AS highrisk,
           count(*) FILTER (nutritional_counselling NOT IN (0, 1)) AS nutritional_counselling
    FROM demographics
),
feed_nulls AS (
    SELECT count(*) - count(participant_id) AS participant_id, count(*) - count(op) AS op,
           count(*) - count(changed_at) AS changed_at
    FROM demographics_changes
)
SELECT table_name, 'participant_id' AS column_name, 'unique_key' AS rule_name,
       count(participant_id) - count(DISTINCT participant_id) AS violation_count
FROM names LEFT JOIN ids USING (table_name) GROUP BY table_name
UNION ALL
SELECT table_name, 'participant_id', 'foreign_key', count(participant_id)
FROM names LEFT JOIN orphans USING (table_name)
WHERE table_name <> 'demographics' GROUP BY table_name
UNION ALL
SELECT 'demographics', name, 'enum', value FROM (UNPIVOT stray_flags ON COLUMNS(*))
UNION ALL
SELECT 'demographics_changes', name, 'not_null', value FROM (UNPIVOT feed_nulls ON COLUMNS(*))
UNION ALL
SELECT 'demographics_changes', 'change_id', 'unique_key', count(*) - count(DISTINCT change_id)
FROM demographics_changes
UNION ALL
SELECT 'demographics_changes', 'op', 'enum', count(*)
FROM demographics_changes WHERE op NOT IN ('INSERT', 'UPDATE', 'DELETE')
UNION ALL
SELECT 'infant_outcomes', 'birth_weight', 'range', count(*)
FROM infant_outcomes WHERE birth_weight < 0 OR birth_weight >= 6
