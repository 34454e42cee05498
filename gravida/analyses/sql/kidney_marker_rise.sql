SELECT participant_id, creatinine_change_percent,
       round((u_albumin_v3 / nullif(u_albumin_v1, 0) * 100 - 100)::DECIMAL(38, 9), 2)::DOUBLE
           AS u_albumin_change_percent
FROM kidney_function
WHERE u_albumin_change_percent > 20 AND creatinine_change_percent > 20
