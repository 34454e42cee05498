SELECT participant_id, ethnicity, age_above_30, smoking, alcohol_intake, highrisk,
       (1 IN (age_above_30, highrisk) OR smoking IN ('current', 'ex')) IS TRUE
           AS high_risk_pregnancy
FROM demographics
