SELECT ethnicity, if(diagnosed_gdm = 1, 'GDM', 'Non-GDM') AS gdm_status,
       count(*) AS participant_count
FROM demographics JOIN glucose_tests USING (participant_id)
WHERE diagnosed_gdm IN (0, 1)
GROUP BY ALL
