SELECT participant_id, height_m, 2::BIGINT AS height_rank
FROM demographics
WHERE height_m = (
    SELECT max(height_m) FROM demographics WHERE height_m < (SELECT max(height_m) FROM demographics)
)
