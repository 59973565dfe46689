WITH asked AS (SELECT question_id AS qid, * FROM question_log),
{vector_scores}
SELECT question_id, (row_number() OVER (PARTITION BY qid ORDER BY score DESC, id))::INT AS rank, id, dept, score
FROM scored JOIN asked USING (qid, dept) QUALIFY rank <= 5
