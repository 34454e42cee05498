WITH drops AS (
    SELECT *, (100 - vitd_v3 / nullif(vitd_v1, 0) * 100)::DECIMAL(38, 9) AS unrounded
    FROM biomarkers
)
SELECT participant_id, vitd_v1, vitd_v3, round(unrounded, 2)::DOUBLE AS percentage_drop
FROM drops
WHERE unrounded > 50
