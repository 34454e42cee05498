SELECT category, count(participant_id) AS participant_count
FROM (VALUES ('GDM', 1), ('NON GDM', 0)) AS categories (category, diagnosed_gdm)
LEFT JOIN glucose_tests USING (diagnosed_gdm)
GROUP BY category
