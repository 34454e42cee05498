WITH counts AS (
    SELECT count(*) AS total,
           count(*) FILTER (smoking = 'Current' OR alcohol_intake = 1) AS exposed,
           count(*) FILTER (smoking <> 'Current' AND alcohol_intake <> 1) AS unexposed
    FROM demographics JOIN pregnancy_info USING (participant_id)
    WHERE 1 IN (miscarried, miscarriage_after_28_weeks, miscarriage_before_28_weeks)
)
SELECT total AS total_miscarriages,
       round((100 * exposed / nullif(total, 0))::DECIMAL(38, 9), 2)::DOUBLE AS using_pct,
       round((100 * unexposed / nullif(total, 0))::DECIMAL(38, 9), 2)::DOUBLE AS not_using_pct
FROM counts
