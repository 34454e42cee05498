SELECT participant_id, apgar_1_min, apgar_3_min, birth_weight
FROM infant_outcomes
WHERE least(apgar_1_min, apgar_3_min) < 7 OR birth_weight < 2.5
