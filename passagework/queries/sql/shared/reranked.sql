-- The first `depth.fetched` rows of `visible` for each non-null question of `asked`, reranked to `depth.kept`.
candidates AS (
    SELECT qid, id, pdf_name, content, score,
        (row_number() OVER (PARTITION BY qid ORDER BY score DESC, id))::INT AS search_rank
    FROM visible QUALIFY search_rank <= (SELECT fetched FROM depth)
),
token_sets AS (
    SELECT candidates.*,
        list_distinct(regexp_extract_all(lower(question), '[\p{L}\p{N}]+')) AS asked_tokens,
        list_distinct(regexp_extract_all(lower(coalesce(content, '')), '[\p{L}\p{N}]+')) AS offered_tokens
    FROM candidates JOIN asked USING (qid) WHERE question IS NOT NULL
),
reranked AS (
    SELECT *,
        len(list_intersect(asked_tokens, offered_tokens))
            / greatest(len(list_distinct(asked_tokens || offered_tokens)), 1) AS rerank_score,
        (row_number() OVER (PARTITION BY qid ORDER BY rerank_score DESC, search_rank))::INT AS rank
    FROM token_sets QUALIFY rank <= (SELECT kept FROM depth)
)
