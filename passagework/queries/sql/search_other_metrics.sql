WITH asked AS (SELECT query_id AS qid, * FROM questions),
{vector_scores},
measured AS (
    SELECT qid, 'dot' AS metric, id, round(dot, 6) AS score, -round(dot, 6) AS badness FROM scored
    UNION ALL SELECT qid, 'l2', id, round(distance, 6), round(distance, 6) FROM scored
)
SELECT qid AS query_id, metric, (row_number() OVER (PARTITION BY qid, metric ORDER BY badness, id))::INT AS rank,
    id, score
FROM measured QUALIFY rank <= 5
