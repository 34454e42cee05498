WITH cohort AS (
    SELECT *, diagnosed_gdm = 1 AS is_case
    FROM demographics JOIN glucose_tests USING (participant_id)
),
shares AS (
    SELECT avg(if(is_case AND age_above_30 = 1, 100, 0)) AS cohort_gdm_over_30_pct,
           avg(if(age_above_30 = 1, 100, 0)) FILTER (is_case) AS over_30_pct,
           avg(if(bmi_kgm2_v1 >= 25, 100, 0)) FILTER (is_case) AS high_bmi_pct,
           avg(if(family_history = 1, 100, 0)) FILTER (is_case) AS family_history_pct,
           avg(if(highrisk = 1, 100, 0)) FILTER (is_case) AS highrisk_pct,
           avg(if(1 IN (highrisk, family_history), 1, 0)) FILTER (is_case) AS history_proportion
    FROM cohort
),
rounded AS (SELECT round(COLUMNS(*)::DECIMAL(38, 9), 2) FROM shares)
SELECT COLUMNS(*)::DOUBLE, (100 * history_proportion)::INT AS history_pct
FROM rounded
