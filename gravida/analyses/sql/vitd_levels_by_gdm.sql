WITH levels AS (
    SELECT diagnosed_gdm AS gdm, unnest([1, 3]) AS visit, unnest([vitd_v1, vitd_v3]) AS level
    FROM biomarkers JOIN glucose_tests USING (participant_id)
    WHERE diagnosed_gdm IN (0, 1)
)
SELECT visit, count(*) FILTER (gdm = 1) AS gdm_count, count(*) FILTER (gdm = 0) AS non_gdm_count,
       avg(level) FILTER (gdm = 1) AS gdm_mean_level,
       avg(level) FILTER (gdm = 0) AS non_gdm_mean_level,
       round(try_cast(corr(level, gdm) AS DECIMAL(18, 12)), 5)::DOUBLE AS correlation
FROM (VALUES (1), (3)) AS visits (visit)
LEFT JOIN (FROM levels WHERE isfinite(level)) USING (visit)
GROUP BY visit
