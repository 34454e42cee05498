SELECT ethnicity, if(age_above_30 = 1, 'Above 30', 'Below 30') AS age_criteria,
       count(*) AS participant_count
FROM demographics
GROUP BY ALL
