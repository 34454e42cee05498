WITH swapped AS (
    SELECT * FROM vital_signs WHERE systolic_bp_v1 < diastolic_bp_v1
),
weights AS (
    SELECT *, if(birth_weight > 100, birth_weight / 1000, birth_weight) AS kilograms
    FROM infant_outcomes
)
SELECT 1 AS statement_number, 'glucose_tests' AS table_name, participant_id,
       'insulin_metformin' AS column_name, NULL::VARCHAR AS old_text, 'Unknown' AS new_text,
       NULL::DOUBLE AS old_number, NULL::DOUBLE AS new_number
FROM glucose_tests WHERE insulin_metformin IS NULL
UNION ALL
SELECT 3, 'glucose_tests', participant_id, 'review', NULL, 'Check therapy', NULL, NULL
FROM glucose_tests WHERE diagnosed_gdm = 1 AND coalesce(insulin_metformin, 'Unknown') = 'Unknown'
UNION ALL
SELECT 4, 'vital_signs', participant_id, 'systolic_bp_v1', NULL, NULL,
       systolic_bp_v1, diastolic_bp_v1
FROM swapped
UNION ALL
SELECT 4, 'vital_signs', participant_id, 'diastolic_bp_v1', NULL, NULL,
       diastolic_bp_v1, systolic_bp_v1
FROM swapped
UNION ALL
SELECT 5, 'infant_outcomes', participant_id, 'birth_weight', NULL, NULL, birth_weight, kilograms
FROM weights WHERE birth_weight > 100
UNION ALL
SELECT 6, 'infant_outcomes', participant_id, 'birth_weight', NULL, NULL, kilograms, NULL
FROM weights WHERE kilograms < 0 OR kilograms >= 6
