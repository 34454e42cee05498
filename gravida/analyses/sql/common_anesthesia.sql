SELECT epidural_spinal AS anesthesia, count(*) AS participant_count
FROM maternal_health_info
WHERE anesthesia <> 'No'
GROUP BY ALL
ORDER BY participant_count DESC, anesthesia
LIMIT 1
