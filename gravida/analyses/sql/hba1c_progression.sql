WITH patients (participant_id, v1, v2, v3) AS (
    SELECT participant_id, hba1c_v1, hba1c_v2, hba1c_v3 FROM glucose_tests WHERE diagnosed_gdm = 1
)
SELECT participant_id, v1 AS hba1c_v1, v2 AS hba1c_v2, v3 AS hba1c_v3,
       CASE WHEN coalesce(v2, v3) IS NULL THEN 'INSUFFICIENT DATA'
            WHEN if(v3 IS NULL, v2 > v1, v3 > v1 OR v3 > v2) THEN 'Progression'
            WHEN if(v3 IS NULL, v2 < v1, v3 < v1 AND (v3 < v2) IS NOT FALSE) THEN 'Regression'
            ELSE 'STABLE'
       END AS status
FROM patients
