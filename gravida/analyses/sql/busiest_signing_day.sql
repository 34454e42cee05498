WITH signers AS (
    SELECT DISTINCT dayname(date_form_signed) AS day_of_the_week, participant_id
    FROM documentation_track
)
SELECT day_of_the_week, count(*) AS unique_participants
FROM signers
GROUP BY ALL
ORDER BY unique_participants DESC, day_of_the_week NULLS LAST
LIMIT 1
