SELECT * REPLACE (coalesce(insulin_metformin, 'Unknown') AS insulin_metformin)
FROM glucose_tests
