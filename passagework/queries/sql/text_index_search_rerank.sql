WITH asked AS (SELECT query_id AS qid, * FROM questions),
{passage_text_scores},
visible AS (FROM scored),
depth AS (SELECT 4 AS fetched, 3 AS kept),
{reranked}
SELECT qid AS query_id, rank, id, pdf_name AS file, content AS text, search_rank, score, rerank_score FROM reranked
