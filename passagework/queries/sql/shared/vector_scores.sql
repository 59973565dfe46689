-- Every row of `asked(qid, embedding)` against every passage, both with a valid embedding.
{valid_passages},
valid_asked AS (
    SELECT qid, embedding::DOUBLE[] AS vector FROM asked
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
scored AS (
    SELECT qid, p.id, p.pdf_name, p.dept, p.content,
        list_dot_product(q.vector, p.vector) AS dot,
        list_distance(q.vector, p.vector) AS distance,
        sqrt(list_dot_product(q.vector, q.vector) * list_dot_product(p.vector, p.vector)) AS lengths,
        CASE WHEN lengths = 0 THEN 0 ELSE round(dot / lengths, 6) END AS score
    FROM valid_asked q, valid_passages p
)
