WITH readings AS (SELECT hba1c_v3 AS hba1c FROM glucose_tests WHERE ogtt_high_10 = 1)
SELECT max(hba1c) AS max_hba1c, min(hba1c) AS min_hba1c,
       round(avg(hba1c)::DECIMAL(38, 9), 2)::DOUBLE AS avg_hba1c
FROM readings
