SELECT participant_id, alt_change_percent, vitd_supplements
FROM biomarkers
WHERE vitd_supplements = 1 AND alt_change_percent NOT BETWEEN 5.9 AND 97.1
