-- Each row of `asked` with its reranked passages, their joined texts and the offline model's answer.
{reranked},
gathered AS (
    SELECT qid, list(id ORDER BY rank) AS ids,
        list(struct_pack(source := pdf_name, page_content := content) ORDER BY rank) AS documents,
        string_agg(content, E'\n\n' ORDER BY rank) AS joined
    FROM reranked GROUP BY qid
),
contexts AS (
    SELECT qid, question, coalesce(ids, []) AS passage_ids, coalesce(documents, []) AS context,
        coalesce(joined, '') AS context_text,
        regexp_extract_all(context_text, '[^\t-\r\x{85}\p{Z}]+') AS words,
        coalesce(array_to_string(words[1:40], ' '), '') AS opening,
        CASE
            WHEN question IS NULL THEN NULL
            WHEN len(words) = 0 THEN 'Sorry - I don''t have enough information to answer that.'
            WHEN len(words) <= 40 THEN opening
            ELSE coalesce(nullif(regexp_extract(opening, '^(.*[.!?])( |$)', 1), ''), opening)
        END AS answer
    FROM asked LEFT JOIN gathered USING (qid)
)
