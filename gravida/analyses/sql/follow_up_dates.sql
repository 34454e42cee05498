SELECT participant_id, edd_v1,
       edd_v1 - 280 AS visit_1_date, edd_v1 - 182 AS visit_2_date, edd_v1 - 84 AS visit_3_date
FROM pregnancy_info
