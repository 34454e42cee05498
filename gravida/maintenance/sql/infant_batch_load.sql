WITH numbered AS (
    SELECT participant_id, (row_number() OVER (ORDER BY participant_id) + 99) // 100 AS batch_number
    FROM infant_outcomes
)
SELECT batch_number, count(*) AS batch_rows,
       (sum(count(*)) OVER (ORDER BY batch_number))::BIGINT AS total_rows,
       min(participant_id) AS first_participant_id, max(participant_id) AS last_participant_id
FROM numbered
GROUP BY batch_number
