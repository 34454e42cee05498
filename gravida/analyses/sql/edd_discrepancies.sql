SELECT participant_id, edd_v1, us_edd, (edd_v1 - us_edd)::INT AS days_difference,
       if(abs(days_difference) > 10, (us_edd - edd_v1)::INT, NULL) AS discrepancy_days
FROM documentation_track JOIN pregnancy_info USING (participant_id)
