SELECT year(date_form_signed)::INT AS year_signed, count(*) AS participant_count
FROM documentation_track
GROUP BY ALL
