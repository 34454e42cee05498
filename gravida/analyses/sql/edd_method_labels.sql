WITH names (edd_estimation_method, spelt_out) AS (
    VALUES ('CRL', 'Crown-Rump Length'), ('BPD', 'Biparietal Diameter')
)
SELECT pregnancy_info.*
       REPLACE (coalesce(spelt_out, edd_estimation_method, 'Unknown') AS edd_estimation_method)
FROM pregnancy_info LEFT JOIN names USING (edd_estimation_method)
