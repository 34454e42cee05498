SELECT coalesce(nullif(left(insulin_metformin, 1), ''), 'Unknown') AS initial,
       count(*) AS participant_count
FROM glucose_tests
GROUP BY ALL
