WITH cases AS (
    SELECT if(previous_gdm = 1, 1, 0) + if(family_history = 1, 2, 0) AS history
    FROM glucose_tests
    JOIN demographics USING (participant_id)
    LEFT JOIN screening USING (participant_id)
    WHERE diagnosed_gdm = 1
)
SELECT history_group, count(history) AS case_count,
       round((case_count / nullif((SELECT count(*) FROM cases), 0))::DECIMAL(38, 9), 2)::DOUBLE
           AS proportion
FROM (
    VALUES ('neither', [0]), ('own_only', [1]), ('family_only', [2]), ('both', [3]),
           ('either', [1, 2, 3])
) AS groups (history_group, histories)
LEFT JOIN cases ON list_contains(histories, history)
GROUP BY history_group
