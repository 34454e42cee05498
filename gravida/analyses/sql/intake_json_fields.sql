WITH records AS (SELECT participant_id, if(json_valid(info), info, NULL) AS intake FROM screening)
SELECT participant_id, json_extract(intake, '$.name')::VARCHAR AS participant_name,
       json_extract_string(intake, '$.address.city') AS city_name
FROM records
