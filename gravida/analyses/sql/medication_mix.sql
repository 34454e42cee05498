WITH patients AS (SELECT insulin_metformin AS drug FROM glucose_tests WHERE diagnosed_gdm = 1),
regimens (medication_type, drug) AS (
    VALUES ('Insulin', 'Insulin'), ('Insulin & Metformin', 'MetforminInsulin'),
           ('No Medication', 'No'), ('Metformin', 'Metformnin')
)
SELECT medication_type,
       100 * count(patients.drug) // nullif((SELECT count(*) FROM patients), 0) AS percentage
FROM regimens LEFT JOIN patients USING (drug)
GROUP BY medication_type
