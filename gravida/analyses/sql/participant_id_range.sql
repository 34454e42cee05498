SELECT participant_id
FROM demographics
WHERE participant_id BETWEEN 100 AND 200
ORDER BY ALL
