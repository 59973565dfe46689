WITH chosen AS (
    SELECT question_id, count(*) AS used, string_agg(content, E'\n\n' ORDER BY id) AS context
    FROM (SELECT DISTINCT question_id, passage_id FROM judgments WHERE relevant = 1)
    JOIN passages ON id = passage_id WHERE content IS NOT NULL GROUP BY question_id
)
SELECT question_id, coalesce(used, 0)::INT AS context_passages,
    [
        struct_pack(role := 'system', content := 'Your answers should only use the context that is provided.'),
        struct_pack(role := 'user', content := question || coalesce(E'\n\nContext: ' || context, ''))
    ] AS messages
FROM question_log LEFT JOIN chosen USING (question_id) WHERE question IS NOT NULL
