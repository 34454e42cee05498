SELECT dayname(date_form_signed) AS day_of_the_week,
       count(DISTINCT participant_id) AS unique_participants
FROM documentation_track
GROUP BY ALL
