SELECT year(date_form_signed)::INT AS year_signed, count(*) AS participant_count
FROM documentation_track
WHERE month(date_form_signed) = 5
GROUP BY ALL
