WITH fields AS (
    SELECT participant_id, gestational_age_v1, string_split(gestational_age_v1, '+') AS texts,
           [try_cast(regexp_extract(text, '^[[:space:]]*(-?[0-9]+)[[:space:]]*$', 1) AS INT)
            FOR text IN texts] AS numbers
    FROM pregnancy_info
)
SELECT participant_id, gestational_age_v1,
       if(texts IS NULL, 0,
          try_cast(7::BIGINT * numbers[1] + if(texts[2] <> '', numbers[2], 0) AS INT))
           AS gestational_days
FROM fields
