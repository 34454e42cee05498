SELECT round(try_cast(corr(diagnosed_with_vitd_deficiency, diagnosed_gdm) AS DECIMAL(18, 12)), 5)
           ::DOUBLE AS correlation
FROM biomarkers JOIN glucose_tests USING (participant_id)
