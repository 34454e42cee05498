SELECT participant_id, previous_gdm, diagnosed_gdm, infant_outcomes.* EXCLUDE (participant_id),
       gestational_age_v1 AS gestational_age, ga_delivery, delivered_before_36_weeks, still_birth
FROM infant_outcomes
JOIN glucose_tests USING (participant_id)
JOIN pregnancy_info USING (participant_id)
JOIN screening USING (participant_id)
WHERE diagnosed_gdm = 1
