WITH cases AS (
    SELECT insulin_metformin ILIKE '%insulin%' AS on_insulin,
           (SELECT date_trunc('month', min(date_form_signed))::DATE FROM documentation_track AS form
            WHERE form.participant_id = test.participant_id) AS enrolment_month
    FROM glucose_tests AS test
    WHERE diagnosed_gdm = 1
),
months AS (
    SELECT enrolment_month, count(*) AS case_count, count(*) FILTER (on_insulin) AS insulin_count
    FROM cases GROUP BY ALL
)
SELECT *, (sum(case_count) OVER so_far)::BIGINT AS cumulative_cases,
       (sum(insulin_count) OVER so_far)::BIGINT AS cumulative_insulin,
       round((100 * cumulative_insulin / cumulative_cases)::DECIMAL(38, 9), 2)::DOUBLE
           AS cumulative_insulin_pct
FROM months
WINDOW so_far AS (ORDER BY enrolment_month NULLS LAST)
