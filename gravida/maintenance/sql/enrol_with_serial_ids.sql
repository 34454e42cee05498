WITH requests AS (
    SELECT DISTINCT change_id, new_row FROM demographics_changes
    WHERE op = 'INSERT' AND participant_id IS NULL AND new_row IS NOT NULL
),
taken AS (
    SELECT participant_id FROM demographics UNION SELECT participant_id FROM demographics_changes
)
SELECT *, NULL::BIGINT AS source_change_id FROM demographics
UNION ALL
SELECT (SELECT coalesce(max(participant_id), 0) FROM taken)
           + row_number() OVER (ORDER BY change_id),
       new_row.*, change_id
FROM requests
