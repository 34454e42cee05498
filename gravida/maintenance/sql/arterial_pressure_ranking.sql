WITH weighted AS (
    SELECT participant_id, 2::BIGINT * diastolic_bp_v1 + systolic_bp_v1 AS v1,
           2::BIGINT * diastolic_bp_v3 + systolic_bp_v3 AS v3
    FROM vital_signs
)
SELECT participant_id, (v1 // 3)::INT AS map_v1, (v3 // 3)::INT AS map_v3,
       if(map_v1 < 70, 'LOW', if(map_v1 <= 100, 'NORMAL', 'HIGH')) AS category_v1,
       if(map_v3 < 70, 'LOW', if(map_v3 <= 100, 'NORMAL', 'HIGH')) AS category_v3,
       round((v1 + v3) / 6, 2) AS map_avg,
       dense_rank() OVER (ORDER BY (v1 // 3 + v3 // 3) // 2 DESC) AS map_rank
FROM weighted
WHERE v1 + v3 IS NOT NULL
