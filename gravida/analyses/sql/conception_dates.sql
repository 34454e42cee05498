SELECT participant_id, us_edd, us_edd - 266 AS conception_date
FROM documentation_track
