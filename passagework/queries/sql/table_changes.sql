WITH
{changed_passages}
SELECT coalesce(a.id, b.id) AS id,
    CASE WHEN a.id IS NULL THEN 'insert' WHEN b.id IS NULL THEN 'delete' ELSE 'update' END AS change,
    CASE WHEN a.id = b.id THEN a.content IS DISTINCT FROM b.content END AS content_changed,
    CASE WHEN a.id = b.id THEN a.embedding IS DISTINCT FROM b.embedding END AS embedding_changed
FROM passages a FULL JOIN changed_passages b ON a.id = b.id
WHERE (a.id, a.pdf_name, a.dept, a.content, a.embedding)
    IS DISTINCT FROM (b.id, b.pdf_name, b.dept, b.content, b.embedding)
