WITH asked AS (SELECT query_id AS qid, * FROM questions),
{vector_scores},
visible AS (FROM scored),
depth AS (SELECT 10 AS fetched, 2 AS kept),
{contexts}
SELECT qid AS query_id, question, passage_ids, context,
    E'Use the following pieces of context to answer the question at the end:\n\n<context>\n' || context_text
        || E'\n</context>\n\nQuestion: ' || question || E'\n\nAnswer:\n' AS prompt,
    answer
FROM contexts
