SELECT *
FROM vital_signs
WHERE (systolic_bp_v1 < diastolic_bp_v1 OR systolic_bp_v3 < diastolic_bp_v3
       OR 0 IN (pulse_v1, pulse_v3)) IS NOT TRUE
