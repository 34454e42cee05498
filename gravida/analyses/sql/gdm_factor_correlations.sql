WITH cells AS (
    SELECT diagnosed_gdm, factor, value
    FROM glucose_tests
    LEFT JOIN demographics USING (participant_id)
    LEFT JOIN screening USING (participant_id)
    LEFT JOIN biomarkers USING (participant_id)
    UNPIVOT (value FOR factor IN (age_above_30, height_m, bmi_kgm2_v1, alcohol_intake,
                                  family_history, highrisk, previous_gdm,
                                  diagnosed_with_vitd_deficiency))
    WHERE diagnosed_gdm IN (0, 1) AND (value IN (0, 1) OR factor IN ('height_m', 'bmi_kgm2_v1'))
),
factors AS (
    SELECT unnest(['age_above_30', 'height_m', 'bmi_kgm2_v1', 'alcohol_intake', 'family_history',
                   'highrisk', 'previous_gdm', 'diagnosed_with_vitd_deficiency']) AS factor
),
findings AS (
    SELECT factor, count(value) AS pair_count,
           nullif(corr(value, diagnosed_gdm), 'NaN'::DOUBLE) AS correlation
    FROM factors LEFT JOIN cells USING (factor)
    GROUP BY factor
)
SELECT *, (row_number() OVER (ORDER BY round(abs(correlation), 12) DESC NULLS LAST, factor))::INT
              AS strength_rank
FROM findings
