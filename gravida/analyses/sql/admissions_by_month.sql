SELECT year(date_form_signed)::INT AS year_signed, month(date_form_signed)::INT AS month_signed,
       count(*) AS participant_count
FROM documentation_track
WHERE year_signed = 2015
GROUP BY ALL
