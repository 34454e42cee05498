WITH counts AS (SELECT ethnicity, count(*) AS participant_count FROM demographics GROUP BY ALL)
SELECT 'all' AS lookup, * FROM counts
UNION ALL
SELECT 'single', * FROM counts WHERE ethnicity = 'Asian'
