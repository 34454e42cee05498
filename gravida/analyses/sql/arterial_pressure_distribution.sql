WITH readings AS (
    SELECT (2::BIGINT * diastolic_bp_v1 + systolic_bp_v1) // 3 AS map_v1,
           (2::BIGINT * diastolic_bp_v3 + systolic_bp_v3) // 3 AS map_v3,
           if(map_v1 < 70, 'LOW', if(map_v1 <= 100, 'NORMAL', 'HIGH')) AS category_v1,
           if(map_v3 < 70, 'LOW', if(map_v3 <= 100, 'NORMAL', 'HIGH')) AS category_v3
    FROM vital_signs
    WHERE map_v1 + map_v3 IS NOT NULL
)
SELECT 'both' AS breakdown, category_v1, category_v3, count(*) AS patient_count
FROM readings GROUP BY category_v1, category_v3
UNION ALL SELECT 'visit_1', category_v1, NULL, count(*) FROM readings GROUP BY category_v1
UNION ALL SELECT 'visit_3', NULL, category_v3, count(*) FROM readings GROUP BY category_v3
