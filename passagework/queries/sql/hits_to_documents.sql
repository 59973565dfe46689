WITH asked AS (SELECT query_id AS qid, * FROM questions),
{vector_scores}
SELECT qid AS query_id, (row_number() OVER (PARTITION BY qid ORDER BY score DESC, id))::INT AS rank,
    content AS page_content, map(['id', 'pdf_name', 'dept'], [id::VARCHAR, pdf_name, dept]) AS metadata, score
FROM scored QUALIFY rank <= 2
