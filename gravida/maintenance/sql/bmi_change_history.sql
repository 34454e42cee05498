WITH versions AS (
    SELECT DISTINCT change_id, participant_id, new_row.bmi_kgm2_v1 AS bmi
    FROM demographics_changes
    WHERE op IN ('INSERT', 'UPDATE') AND participant_id IS NOT NULL AND new_row IS NOT NULL
)
SELECT change_id, participant_id, row_number() OVER history AS version_number, bmi,
       lag(bmi) OVER history AS previous_bmi, bmi - previous_bmi AS bmi_change
FROM versions
WINDOW history AS (PARTITION BY participant_id ORDER BY change_id)
