SELECT participant_id, height_m, weight_v3,
       round_even(weight_v3 / (height_m * height_m), 0) AS bmi_v3
FROM demographics JOIN body_compositions USING (participant_id)
WHERE height_m <> 0 AND weight_v3 IS NOT NULL
ORDER BY bmi_v3 DESC, participant_id, weight_v3 DESC
LIMIT 1
