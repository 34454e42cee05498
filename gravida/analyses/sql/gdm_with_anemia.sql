SELECT count(*) AS participant_count
FROM biomarkers JOIN glucose_tests USING (participant_id)
WHERE diagnosed_gdm = 1 AND (hb_v1 < 11 OR hb_v3 < 10.5)
