WITH applied AS (
    SELECT DISTINCT * FROM demographics_changes
    WHERE participant_id IS NOT NULL
      AND (op IN ('INSERT', 'UPDATE') AND new_row IS NOT NULL OR op = 'DELETE' AND NOT via_view)
),
steps AS (
    SELECT participant_id, change_id, if(op = 'DELETE', NULL, new_row) AS state FROM applied
    UNION ALL
    SELECT participant_id, NULL, struct_pack(*COLUMNS(* EXCLUDE (participant_id))) FROM demographics
),
turns AS (
    SELECT * FROM steps
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY participant_id ORDER BY change_id NULLS FIRST)
)
SELECT participant_id, count(state) OVER in_order AS version_number, state.*,
       change_id AS from_change_id, lead(change_id) OVER in_order AS to_change_id
FROM turns
WINDOW in_order AS (PARTITION BY participant_id ORDER BY change_id NULLS FIRST)
QUALIFY state IS NOT NULL
