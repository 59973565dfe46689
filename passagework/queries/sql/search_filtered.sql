WITH asked AS (SELECT query_id AS qid, * FROM questions),
{vector_scores},
excluded AS (
    SELECT qid, try_cast(entry AS BIGINT) AS id FROM (SELECT qid, unnest(exclude_ids) AS entry FROM asked)
    WHERE regexp_full_match(entry, '[0-9]+')
)
SELECT qid AS query_id, (row_number() OVER (PARTITION BY qid ORDER BY score DESC, id))::INT AS rank, id, dept, score
FROM scored ANTI JOIN excluded USING (qid, id) WHERE dept <> 'shared-services' QUALIFY rank <= 2
