WITH bands (band, low, high) AS (
    VALUES ('extremely_low_bw', 0, 1), ('very_low_bw', 1, 1.5), ('low_bw', 1.5, 2.5),
           ('normal_bw', 2.5, 4), ('high_bw', 4, 6)
)
SELECT DISTINCT participant_id, birth_weight, band
FROM infant_outcomes JOIN bands ON birth_weight >= low AND birth_weight < high
