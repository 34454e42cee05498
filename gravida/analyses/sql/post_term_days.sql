SELECT participant_id, ga_delivery, round_even((ga_delivery - 40) * 7, 0)::BIGINT AS days_delayed
FROM pregnancy_info
WHERE ga_delivery > 40
