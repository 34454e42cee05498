WITH signs AS (
    SELECT *,
           lower(trim(insulin_metformin, ' ')) IN ('insulin', 'metformin', 'metformininsulin')
               AS takes_drug,
           [coalesce(reading, 0) FOR reading IN [hba1c_v1, hba1c_v2, hba1c_v3]] AS course
    FROM glucose_tests
)
SELECT participant_id, glucose_lowering_therapy, insulin_metformin, hba1c_v1, hba1c_v2, hba1c_v3,
       CASE WHEN glucose_lowering_therapy = 1 OR takes_drug THEN 'Already on therapy'
            WHEN glucose_lowering_therapy = 0 AND course <> list_reverse_sort(course)
                THEN 'Need therapy'
            ELSE 'Stable/unknown'
       END AS therapy_prediction
FROM signs
