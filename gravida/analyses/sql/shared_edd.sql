SELECT participant_id, edd_v1
FROM pregnancy_info
QUALIFY count(edd_v1) OVER (PARTITION BY edd_v1) > 1
