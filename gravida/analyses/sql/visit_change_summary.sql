WITH weighings AS (SELECT DISTINCT * FROM body_compositions),
vitals AS (SELECT DISTINCT * FROM vital_signs),
readings (participant_id, measure_name, v1, v3) AS (
    SELECT participant_id, 'calcium', calcium_v1, calcium_v3 FROM biomarkers
    UNION ALL SELECT participant_id, 'hb', hb_v1, hb_v3 FROM biomarkers
    UNION ALL SELECT participant_id, 'vitd', vitd_v1, vitd_v3 FROM biomarkers
    UNION ALL SELECT participant_id, 'hba1c', hba1c_v1, hba1c_v3 FROM glucose_tests
    UNION ALL SELECT participant_id, 'u_albumin', u_albumin_v1, u_albumin_v3 FROM kidney_function
    UNION ALL SELECT participant_id, 'weight', weight_v1, weight_v3 FROM weighings
    UNION ALL SELECT participant_id, 'systolic_bp', systolic_bp_v1, systolic_bp_v3 FROM vitals
    UNION ALL SELECT participant_id, 'diastolic_bp', diastolic_bp_v1, diastolic_bp_v3 FROM vitals
    UNION ALL SELECT participant_id, 'pulse', pulse_v1, pulse_v3 FROM vitals
)
SELECT measure_name,
       CASE diagnosed_gdm WHEN 1 THEN 'GDM' WHEN 0 THEN 'Non-GDM' ELSE 'Unknown' END AS gdm_status,
       count(*) AS row_count, count(v1 + v3) AS pair_count,
       count(*) FILTER (v3 > v1) AS rose, count(*) FILTER (v3 < v1) AS fell,
       count(*) FILTER (v3 = v1) AS unchanged,
       favg(100 * (v3 - v1) / nullif(v1, 0)) AS mean_change_percent,
       stddev_samp(100 * (v3 - v1) / nullif(v1, 0)) AS stddev_change_percent
FROM readings LEFT JOIN glucose_tests USING (participant_id)
GROUP BY ALL
