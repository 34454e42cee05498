WITH shares AS (
    SELECT avg(if(caesarean = 1 AND diagnosed_gdm = 1, 100, 0)) AS with_gdm_pct,
           avg(if(caesarean = 1 AND coalesce(diagnosed_gdm, 0) = 0, 100, 0)) AS without_gdm_pct
    FROM maternal_health_info JOIN glucose_tests USING (participant_id)
)
SELECT round(COLUMNS(*)::DECIMAL(38, 9), 2)::DOUBLE
FROM shares
