WITH asked AS (SELECT question_id AS qid, coalesce(question, '') AS question, dept, embedding FROM question_log),
{vector_scores},
visible AS (FROM scored SEMI JOIN asked USING (qid, dept)),
depth AS (SELECT 10 AS fetched, 10 AS kept),
{reranked},
wanted AS (SELECT DISTINCT question_id AS qid, id FROM judgments JOIN passages ON id = passage_id WHERE relevant = 1),
grid AS (FROM (VALUES ('search'), ('reranked')) stages(stage), (VALUES (1), (2), (5), (10)) cutoffs(k)),
placed AS (
    SELECT stage, k, qid, CASE stage WHEN 'search' THEN search_rank ELSE rank END AS place
    FROM wanted LEFT JOIN reranked USING (qid, id), grid
),
per_question AS (
    SELECT stage, k, qid, count(*) FILTER (place <= k) / count(*) AS share,
        coalesce(1 / min(place) FILTER (place <= k), 0) AS reciprocal
    FROM placed GROUP BY stage, k, qid
)
SELECT stage, k, count(qid) AS questions, avg(sign(share)) AS hit_rate, avg(share) AS recall, avg(reciprocal) AS mrr
FROM grid LEFT JOIN per_question USING (stage, k) GROUP BY stage, k
