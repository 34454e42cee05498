WITH applied AS (
    SELECT DISTINCT change_id, participant_id, op, changed_at, via_view FROM demographics_changes
    WHERE op IN ('INSERT', 'UPDATE') AND new_row IS NOT NULL OR op = 'DELETE' AND NOT via_view
)
SELECT direct.change_id, direct.participant_id, direct.op, direct.changed_at, edit.*,
       direct.change_id > edit.view_change_id AS overrides_view_edit
FROM applied AS direct, LATERAL (
    SELECT viewed.change_id AS view_change_id, viewed.changed_at AS view_changed_at
    FROM applied AS viewed
    WHERE viewed.via_view AND viewed.participant_id = direct.participant_id
      AND direct.changed_at - viewed.changed_at BETWEEN INTERVAL 0 HOUR AND INTERVAL 24 HOUR
    ORDER BY viewed.changed_at DESC, viewed.change_id DESC
    LIMIT 1
) AS edit
WHERE NOT direct.via_view
