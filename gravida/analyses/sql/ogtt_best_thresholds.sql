WITH means AS (
    SELECT diagnosed_gdm,
           try_cast(try_cast((ogtt_0h + ogtt_1h + ogtt_2h) / 3 AS DECIMAL(38, 9)).round(2)
                    AS DECIMAL(10, 2)) AS mean
    FROM glucose_tests
    WHERE diagnosed_gdm IN (0, 1) AND mean IS NOT NULL
),
curve AS (
    SELECT threshold,
           count(*) FILTER (mean > threshold AND diagnosed_gdm = 1) AS true_positives,
           count(*) FILTER (mean > threshold AND diagnosed_gdm = 0) AS false_positives,
           count(*) FILTER (mean <= threshold AND diagnosed_gdm = 1) AS false_negatives,
           count(*) FILTER (mean <= threshold AND diagnosed_gdm = 0) AS true_negatives,
           true_positives / nullif(true_positives + false_negatives, 0) AS sensitivity,
           true_negatives / nullif(true_negatives + false_positives, 0) AS specificity
    FROM (SELECT DISTINCT mean AS threshold FROM means), means
    GROUP BY threshold
)
(SELECT 'youden' AS rule, * FROM curve WHERE sensitivity + specificity IS NOT NULL
 ORDER BY round(sensitivity + specificity, 13) DESC, threshold LIMIT 1)
UNION ALL
(SELECT 'rule_out', * FROM curve WHERE sensitivity >= 0.9 ORDER BY threshold DESC LIMIT 1)
UNION ALL
(SELECT 'rule_in', * FROM curve WHERE specificity >= 0.9 ORDER BY threshold LIMIT 1)
