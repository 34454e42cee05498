WITH compared AS (
    SELECT 'demographics' AS table_name, participant_id,
           participant_id NOT IN (SELECT participant_id FROM demographics_changes) AS is_absent
    FROM demographics
    UNION ALL
    SELECT 'demographics_changes', participant_id,
           participant_id NOT IN (SELECT participant_id FROM demographics)
    FROM demographics_changes
)
SELECT table_name, participant_id, count(*) AS row_count,
       if(is_absent, 'absent', 'undecided') AS verdict
FROM compared
WHERE is_absent IS NOT FALSE
GROUP BY ALL
