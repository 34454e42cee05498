SELECT participant_id, ethnicity, hb_v1, hb_v3,
       round_even(hb_v3 - hb_v1, 0)::INT AS hb_change,
       favg(hb_v3 - hb_v1) OVER (PARTITION BY ethnicity) AS group_mean_change,
       round_even(group_mean_change, 0)::INT AS avg_hb_change_per_ethnicity
FROM demographics JOIN biomarkers USING (participant_id)
WHERE hb_v3 - hb_v1 IS NOT NULL
