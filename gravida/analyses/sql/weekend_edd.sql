SELECT participant_id, lower(dayname(edd_v1)) AS day_name
FROM pregnancy_info
WHERE isodow(edd_v1) >= 6
