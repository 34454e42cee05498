SELECT participant_id
FROM glucose_tests
WHERE diagnosed_gdm = 1
