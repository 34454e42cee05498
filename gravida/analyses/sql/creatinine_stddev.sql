SELECT round(stddev_samp(u_creatinine_v1)::DECIMAL(38, 9), 2)::DOUBLE AS stddev_u_creatinine_v1
FROM kidney_function
