SELECT if(diagnosed_gdm = 1, 'GDM', 'Non-GDM') AS gdm_status,
       round(favg(ga_delivery)::DECIMAL(38, 9), 2)::DOUBLE AS avg_gestational_age_weeks
FROM pregnancy_info JOIN glucose_tests USING (participant_id)
WHERE diagnosed_gdm IN (0, 1)
GROUP BY ALL
