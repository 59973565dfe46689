WITH
{changed_passages},
entries AS (
    SELECT * FROM (SELECT false AS changed, * FROM passages UNION ALL SELECT true, * FROM changed_passages)
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
),
steps(step, action, changed) AS (
    VALUES (1, 'created', false), (2, 'kept', false), (3, 'synced', true), (4, 'rebuilt', true)
)
SELECT step, action, count(id) AS indexed_rows, coalesce(sum(length(content)), 0)::BIGINT AS content_chars
FROM steps LEFT JOIN entries USING (changed) GROUP BY step, action
