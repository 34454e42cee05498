SELECT nutritional_counselling, count(*) AS participant_count,
       round(favg(weight_change_percent)::DECIMAL(38, 9), 2)::DOUBLE AS avg_weight_change_percent
FROM (SELECT DISTINCT * FROM body_compositions) JOIN demographics USING (participant_id)
WHERE weight_change_percent IS NOT NULL AND nutritional_counselling IS NOT NULL
GROUP BY ALL
