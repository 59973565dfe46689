-- Every standing question against every passage, by their texts.
texts AS (
    SELECT 'query' AS side, query_id AS key, question AS text FROM questions
    UNION ALL SELECT 'entry', id, content FROM passages
),
{text_scores},
scored AS (SELECT qid, id, pdf_name, dept, content, score FROM text_scores JOIN passages USING (id))
