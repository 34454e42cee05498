WITH raised (participant_id, alert) AS (
    SELECT participant_id, 'anemia' FROM biomarkers WHERE hb_v1 < 11 OR hb_v3 < 10.5
    UNION SELECT participant_id, 'hba1c' FROM glucose_tests WHERE hba1c_v1 >= 41
    UNION SELECT participant_id, 'hypertension' FROM vital_signs
          WHERE diastolic_bp_v3 >= 90 OR systolic_bp_v3 >= 140
    UNION SELECT participant_id, 'newborn' FROM infant_outcomes
          WHERE least(apgar_1_min, apgar_3_min) < 7 OR birth_weight < 2.5
    UNION SELECT participant_id, 'pulse' FROM vital_signs WHERE abs(pulse_v3 - pulse_v1) > 20
    UNION SELECT participant_id, 'vitd_drop' FROM biomarkers
          WHERE vitd_v1 > 0 AND vitd_v3 < vitd_v1 / 2
)
SELECT participant_id, string_agg(alert, ', ' ORDER BY alert) AS alerts,
       count(*)::INT AS alert_count, diagnosed_gdm
FROM raised LEFT JOIN glucose_tests USING (participant_id)
GROUP BY ALL
