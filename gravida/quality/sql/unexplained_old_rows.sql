WITH applied AS (
    SELECT * FROM demographics_changes
    WHERE participant_id IS NOT NULL
      AND (op IN ('INSERT', 'UPDATE') AND new_row IS NOT NULL OR op = 'DELETE' AND NOT via_view)
), states AS (
    SELECT participant_id, ethnicity, age_above_30, height_m, bmi_kgm2_v1 FROM demographics
    UNION
    SELECT participant_id, new_row.ethnicity, new_row.age_above_30, new_row.height_m,
           new_row.bmi_kgm2_v1
    FROM applied WHERE op <> 'DELETE'
), compared AS (
    SELECT c.change_id, c.participant_id, c.op,
           s.participant_id IS NOT NULL
           AND c.old_row.ethnicity = s.ethnicity AND c.old_row.age_above_30 = s.age_above_30
           AND c.old_row.height_m = s.height_m AND c.old_row.bmi_kgm2_v1 = s.bmi_kgm2_v1 AS is_equal
    FROM applied c LEFT JOIN states s ON c.participant_id = s.participant_id
    WHERE c.op <> 'INSERT' AND c.old_row IS NOT NULL
)
SELECT change_id, participant_id, op,
       CASE WHEN bool_or(is_equal IS NULL) THEN 'undecided' ELSE 'absent' END AS verdict
FROM compared
GROUP BY change_id, participant_id, op
HAVING bool_or(is_equal) IS NOT TRUE
