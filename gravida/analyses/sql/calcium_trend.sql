SELECT participant_id, calcium_v1, calcium_v3,
       round((calcium_v3 / nullif(calcium_v1, 0) * 100 - 100)::DECIMAL(38, 9), 2)::DOUBLE
           AS calcium_change_percent
FROM biomarkers
WHERE calcium_v1 + calcium_v3 IS NOT NULL
  AND participant_id IN (SELECT participant_id FROM glucose_tests WHERE diagnosed_gdm = 1)
ORDER BY calcium_change_percent NULLS LAST
