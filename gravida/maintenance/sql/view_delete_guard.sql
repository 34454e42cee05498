SELECT DISTINCT change_id, participant_id, ethnicity,
       'Deletion from view vw_participant_ethnicity is not allowed.' AS notice
FROM demographics_changes JOIN demographics USING (participant_id)
WHERE op = 'DELETE' AND via_view
