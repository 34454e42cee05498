WITH forms AS (
    SELECT participant_id, min(date_form_signed) AS first_form_signed
    FROM documentation_track GROUP BY ALL
),
weighings AS (
    SELECT participant_id, avg(weight_change_percent) AS mean_weight_change_percent
    FROM (SELECT DISTINCT * FROM body_compositions) GROUP BY ALL
),
pressures AS (
    SELECT participant_id, max(systolic_bp_v3) AS max_systolic_bp_v3,
           max(diastolic_bp_v3) AS max_diastolic_bp_v3
    FROM vital_signs GROUP BY ALL
),
infants AS (
    SELECT participant_id, min(birth_weight) AS min_birth_weight, count(*) AS infant_count
    FROM (SELECT DISTINCT * FROM infant_outcomes) GROUP BY ALL
)
SELECT * EXCLUDE (info) REPLACE (coalesce(infant_count, 0) AS infant_count)
FROM demographics
LEFT JOIN biomarkers USING (participant_id)
LEFT JOIN glucose_tests USING (participant_id)
LEFT JOIN pregnancy_info USING (participant_id)
LEFT JOIN kidney_function USING (participant_id)
LEFT JOIN maternal_health_info USING (participant_id)
LEFT JOIN screening USING (participant_id)
LEFT JOIN forms USING (participant_id)
LEFT JOIN weighings USING (participant_id)
LEFT JOIN pressures USING (participant_id)
LEFT JOIN infants USING (participant_id)
