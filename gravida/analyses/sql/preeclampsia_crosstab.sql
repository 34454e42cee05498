WITH readings (systolic, diastolic, pre_eclampsia) AS (
    SELECT systolic_bp_v3, diastolic_bp_v3, pre_eclampsia
    FROM vital_signs JOIN maternal_health_info USING (participant_id)
)
SELECT greatest('1. Normal',
                if(systolic >= 120, '2. Elevated', ''),
                if(systolic >= 130 OR diastolic >= 80, '3. Hypertension_stage1', ''),
                if(systolic >= 140 OR diastolic >= 90, '4. Hypertension_stage2', ''),
                if(systolic > 180 OR diastolic > 120, '5. Hypertension_crisis', ''))
           AS hypertension_status,
       count(*) FILTER (pre_eclampsia = 1) AS preeclampsia_count,
       count(*) FILTER (pre_eclampsia = 0) AS non_preeclampsia_count
FROM readings
GROUP BY ALL
