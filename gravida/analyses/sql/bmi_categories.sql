WITH categories (bmi_category, lowest) AS (
    VALUES ('Underweight', '-inf'::DOUBLE), ('Normal weight', 18.5), ('Overweight', 25),
           ('Obese', 30)
)
SELECT bmi_category, count(*) AS patient_count
FROM demographics ASOF JOIN categories ON bmi_kgm2_v1 >= lowest
GROUP BY bmi_category, lowest
ORDER BY lowest
