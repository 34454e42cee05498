SELECT 'demographics' AS table_name, count(*) AS row_count FROM demographics
UNION ALL SELECT 'biomarkers', count(*) FROM biomarkers
UNION ALL SELECT 'glucose_tests', count(*) FROM glucose_tests
UNION ALL SELECT 'pregnancy_info', count(*) FROM pregnancy_info
UNION ALL SELECT 'kidney_function', count(*) FROM kidney_function
UNION ALL SELECT 'maternal_health_info', count(*) FROM maternal_health_info
UNION ALL SELECT 'screening', count(*) FROM screening
