SELECT if(diagnosed_gdm = 1, 'GDM', 'Non-GDM') AS gdm_status,
       count(*) AS delivery_count, sum(caesarean)::BIGINT AS caesarean_count,
       round(avg(100 * caesarean)::DECIMAL(38, 9), 2)::DOUBLE AS caesarean_pct
FROM maternal_health_info JOIN glucose_tests USING (participant_id)
WHERE diagnosed_gdm IN (0, 1) AND caesarean IN (0, 1)
GROUP BY ALL
