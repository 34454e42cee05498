WITH scores AS (
    SELECT participant_id,
           list_sum([0, (apgar_1_min < 7)::INT, (apgar_3_min < 7)::INT, (birth_weight < 2.5)::INT,
                     birth_injury_fracture, fetal_hypoglycaemia, fetal_jaundice]) AS score
    FROM infant_outcomes
)
SELECT if(diagnosed_gdm = 1, 'GDM', 'Non-GDM') AS gdm_status, count(*) AS total_infants,
       round(avg(score)::DECIMAL(38, 9), 3)::DOUBLE AS avg_composite_score
FROM scores JOIN glucose_tests USING (participant_id)
WHERE diagnosed_gdm IS NOT NULL
GROUP BY ALL
