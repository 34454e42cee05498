SELECT *
FROM demographics
WHERE participant_id = (SELECT max(participant_id) FROM demographics)
