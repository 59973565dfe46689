WITH texts AS (
    SELECT 'query' AS side, item_id AS key, text FROM benchmark
    UNION ALL SELECT 'entry', doc_id, text FROM documents
),
{text_scores},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY qid ORDER BY score DESC, id) AS place FROM text_scores QUALIFY place <= 4
)
SELECT qid AS item_id, CASE WHEN place <= 2 THEN 'plain' ELSE 'filtered' END AS search,
    ((place - 1) % 2 + 1)::INT AS rank, doc_id, text AS page_content, lang, source, score
FROM placed JOIN documents ON doc_id = id
