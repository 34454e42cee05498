SELECT participant_id, pulse_v1, pulse_v3, abs(pulse_v3 - pulse_v1) AS pulse_diff,
       'Outlier' AS outlier_status
FROM vital_signs
QUALIFY max(pulse_diff) OVER (PARTITION BY participant_id) > 20
