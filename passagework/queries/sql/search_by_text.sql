WITH
{passage_text_scores}
SELECT qid AS query_id, (row_number() OVER (PARTITION BY qid ORDER BY score DESC, id))::INT AS rank,
    id, pdf_name, content, score
FROM scored QUALIFY rank <= 4
