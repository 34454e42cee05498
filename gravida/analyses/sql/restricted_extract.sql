SELECT * EXCLUDE (ethnicity)
FROM demographics
ORDER BY participant_id
LIMIT 100
