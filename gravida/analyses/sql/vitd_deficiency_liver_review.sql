SELECT participant_id, alt_change_percent,
       CASE WHEN alt_change_percent BETWEEN 5.9 AND 97.1 THEN 'normal'
            WHEN alt_change_percent < 5.9 THEN 'abnormal_low'
            WHEN NOT isnan(alt_change_percent) THEN 'abnormal_high'
            ELSE 'unmeasured' END AS alt_status,
       vitd_supplements
FROM biomarkers
WHERE diagnosed_with_vitd_deficiency = 1
