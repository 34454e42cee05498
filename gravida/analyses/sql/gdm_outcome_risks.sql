WITH codes AS (
    SELECT participant_id, diagnosed_gdm, caesarean, pre_eclampsia, delivered_before_36_weeks,
           still_birth, birth_injury_fracture, fetal_hypoglycaemia, fetal_jaundice,
           if(birth_weight >= 0 AND birth_weight < 6, (birth_weight < 2.5)::INT, NULL)
               AS low_birth_weight
    FROM (SELECT participant_id, diagnosed_gdm FROM glucose_tests UNION ALL SELECT NULL, NULL)
    LEFT JOIN maternal_health_info USING (participant_id)
    LEFT JOIN pregnancy_info USING (participant_id)
    LEFT JOIN infant_outcomes USING (participant_id)
),
counts AS (
    SELECT outcome,
           count(DISTINCT participant_id) FILTER (diagnosed_gdm = 1 AND code IN (0, 1)) AS n1,
           count(DISTINCT participant_id) FILTER (diagnosed_gdm = 1 AND code = 1) AS e1,
           count(DISTINCT participant_id) FILTER (diagnosed_gdm = 0 AND code IN (0, 1)) AS n0,
           count(DISTINCT participant_id) FILTER (diagnosed_gdm = 0 AND code = 1) AS e0
    FROM codes
    UNPIVOT INCLUDE NULLS (
        code FOR outcome IN (COLUMNS(* EXCLUDE (participant_id, diagnosed_gdm)))
    )
    GROUP BY outcome
)
SELECT outcome, n1 AS gdm_count, e1 AS gdm_events, n0 AS non_gdm_count, e0 AS non_gdm_events,
       nullif(e1, 0) * n0 / nullif(e0 * n1, 0) AS risk_ratio,
       exp(ln(risk_ratio) - 1.96 * error) AS ci_low, exp(ln(risk_ratio) + 1.96 * error) AS ci_high
FROM (
    SELECT *, sqrt((n1 - e1) / nullif(n1 * e1, 0) + (n0 - e0) / nullif(n0 * e0, 0)) AS error
    FROM counts
)
