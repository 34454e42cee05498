SELECT DISTINCT ON (participant_id) participant_id, date_form_signed, us_edd
FROM documentation_track
ORDER BY participant_id, date_form_signed DESC NULLS LAST, us_edd DESC NULLS LAST
