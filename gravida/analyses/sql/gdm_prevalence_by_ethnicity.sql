SELECT ethnicity, count(*) AS participant_count, sum(diagnosed_gdm)::BIGINT AS gdm_count,
       round(avg(100 * diagnosed_gdm)::DECIMAL(38, 9), 2)::DOUBLE AS gdm_pct
FROM demographics JOIN glucose_tests USING (participant_id)
WHERE diagnosed_gdm IN (0, 1)
GROUP BY ALL
