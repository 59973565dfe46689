WITH texts AS (
    SELECT 'query' AS side, question_id AS key, question AS text FROM question_log
    UNION ALL SELECT 'entry', id, content FROM passages
),
{hashed_vectors},
pairs AS (
    SELECT DISTINCT question_id, passage_id
    FROM judgments JOIN question_log USING (question_id) JOIN passages ON id = passage_id
),
dots AS (
    SELECT question_id, passage_id, sum(q.weight * e.weight) AS dot
    FROM pairs
    JOIN hashed q ON q.side = 'query' AND q.key = question_id
    JOIN hashed e ON e.side = 'entry' AND e.key = passage_id AND e.slot = q.slot
    GROUP BY ALL
)
SELECT question_id, passage_id,
    CASE WHEN q.square * e.square = 0 THEN 0 ELSE coalesce(dot, 0) / sqrt(q.square * e.square) END AS similarity
FROM pairs LEFT JOIN dots USING (question_id, passage_id)
LEFT JOIN squares q ON q.side = 'query' AND q.key = question_id
LEFT JOIN squares e ON e.side = 'entry' AND e.key = passage_id
