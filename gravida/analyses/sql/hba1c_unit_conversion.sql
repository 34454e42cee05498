SELECT participant_id,
       hba1c_v1 AS hba1c_v1_ifcc_value,
       (0.0915 * hba1c_v1::DECIMAL(20, 0) + 2.15)::DECIMAL(14, 4) AS hba1c_v1_dcct_value,
       CASE hba1c_v1_dcct_value >= 5.9
           WHEN true THEN 'Requires Attention' WHEN false THEN 'Normal' ELSE 'No data'
       END AS hba1c_v1_status
FROM glucose_tests
