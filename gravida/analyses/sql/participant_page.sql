SELECT row_number() OVER (ORDER BY bmi_kgm2_v1 NULLS LAST, participant_id) AS row_position,
       participant_id, ethnicity, bmi_kgm2_v1
FROM demographics
QUALIFY row_position BETWEEN 201 AND 300
