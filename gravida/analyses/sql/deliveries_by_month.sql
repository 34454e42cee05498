SELECT monthname(edd_v1) AS month_name, count(*) AS participant_count
FROM pregnancy_info
GROUP BY ALL
