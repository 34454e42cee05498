SELECT DISTINCT participant_id, birth_weight
FROM infant_outcomes
WHERE birth_weight >= 0 AND birth_weight < 1
