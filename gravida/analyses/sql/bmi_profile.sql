SELECT CASE WHEN bmi < 18.5 THEN 'Underweight' WHEN bmi < 25 THEN 'Normal weight'
            WHEN bmi < 30 THEN 'Overweight' ELSE 'Obese' END AS bmi_category,
       count(*) AS patient_count, count(DISTINCT bmi) AS bmi_values,
       count(medications) AS medication_count
FROM (SELECT bmi_kgm2_v1 AS bmi, medications FROM demographics)
WHERE bmi IS NOT NULL
GROUP BY bmi_category
