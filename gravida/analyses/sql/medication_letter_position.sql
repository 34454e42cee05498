WITH entries AS (
    SELECT DISTINCT coalesce(nullif(insulin_metformin, ''), 'Unknown') AS drug FROM glucose_tests
)
SELECT drug AS insulin_metformin, strpos(replace(drug, 'N', 'n'), 'n')::INT AS letter_position
FROM entries
