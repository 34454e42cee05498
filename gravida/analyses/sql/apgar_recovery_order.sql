SELECT participant_id, apgar_1_min, apgar_3_min,
       'Critical' AS apgar_1_condition, 'Normal' AS apgar_3_condition,
       row_number() OVER (ORDER BY apgar_1_min, apgar_3_min DESC, participant_id) AS recovery_order
FROM infant_outcomes
WHERE apgar_1_min <= 3 AND apgar_3_min >= 7
