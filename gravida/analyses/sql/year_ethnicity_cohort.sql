SELECT *
FROM pregnancy_info JOIN demographics USING (participant_id)
WHERE year(edd_v1) = 2015 AND ethnicity = 'White'
