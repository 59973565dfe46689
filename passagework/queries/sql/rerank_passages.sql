WITH token_sets AS (
    SELECT question_id, passage_id, pdf_name, content,
        list_distinct(regexp_extract_all(lower(question), '[\p{L}\p{N}]+')) AS asked,
        list_distinct(regexp_extract_all(lower(coalesce(content, '')), '[\p{L}\p{N}]+')) AS offered
    FROM (SELECT DISTINCT question_id, passage_id FROM judgments)
    JOIN question_log USING (question_id) JOIN passages ON id = passage_id
    WHERE question IS NOT NULL
),
scored AS (
    SELECT *, len(list_intersect(asked, offered)) / greatest(len(list_distinct(asked || offered)), 1) AS score
    FROM token_sets
)
SELECT question_id, (row_number() OVER (PARTITION BY question_id ORDER BY score DESC, passage_id))::INT AS rank,
    passage_id, pdf_name AS file, content AS text, score
FROM scored QUALIFY rank <= 3
