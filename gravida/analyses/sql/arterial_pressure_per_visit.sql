SELECT participant_id,
       (diastolic_bp_v1 + (systolic_bp_v1::BIGINT - diastolic_bp_v1) // 3)::INT AS map_v1,
       (diastolic_bp_v3 + (systolic_bp_v3::BIGINT - diastolic_bp_v3) // 3)::INT AS map_v3
FROM vital_signs
