SELECT op, count(DISTINCT change_id) AS change_count,
       count(DISTINCT participant_id) AS participant_count
FROM demographics_changes
WHERE participant_id NOT IN (SELECT participant_id FROM demographics)
GROUP BY op
