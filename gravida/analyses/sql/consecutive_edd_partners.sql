SELECT participant_id, edd_v1, adjacent_edd
FROM pregnancy_info
JOIN (SELECT DISTINCT edd_v1 AS adjacent_edd FROM pregnancy_info) ON abs(edd_v1 - adjacent_edd) = 1
