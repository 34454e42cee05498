WITH applied AS (
    SELECT DISTINCT * FROM demographics_changes
    WHERE participant_id IS NOT NULL
      AND (op IN ('INSERT', 'UPDATE') AND new_row IS NOT NULL OR op = 'DELETE' AND NOT via_view)
)
SELECT row_number() OVER (ORDER BY change_id) AS log_id, change_id, participant_id,
       if(op = 'INSERT', new_row.ethnicity, old_row.ethnicity) AS ethnicity,
       if(op = 'INSERT', new_row.age_above_30, old_row.age_above_30) AS age_above_30,
       try_cast(if(op = 'INSERT', new_row.height_m, old_row.height_m)::VARCHAR AS DECIMAL(10, 2))
           AS height_m,
       try_cast(if(op = 'DELETE', old_row.bmi_kgm2_v1, new_row.bmi_kgm2_v1)::VARCHAR
                AS DECIMAL(10, 2)) AS bmi_kgm2_v1,
       op[1] || lower(op[2:]) AS operation,
       coalesce(changed_at, received_at) AS changed_date
FROM applied
