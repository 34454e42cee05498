SELECT change_id, participant_id, new_row.age_above_30, new_row.smoking, new_row.highrisk,
       (1 IN (new_row.age_above_30, new_row.highrisk) OR new_row.smoking IN ('current', 'ex'))
           IS TRUE AS high_risk_pregnancy
FROM demographics_changes
WHERE op IN ('INSERT', 'UPDATE') AND new_row IS NOT NULL
