WITH audited AS (
    SELECT 'passages' AS source, id, content, embedding FROM passages
    UNION ALL
    SELECT 'passage_changes', id, content, embedding
    FROM (SELECT DISTINCT * FROM passage_changes WHERE change_type <> 'delete')
),
checks AS (
    SELECT source, rule, id, audited.source IS NOT NULL AS present,
        CASE rule
            WHEN 'key_present' THEN id IS NULL
            WHEN 'text_present' THEN NOT regexp_matches(coalesce(content, ''), '[^\t-\r\x{85}\p{Z}]')
            WHEN 'vector_present' THEN embedding IS NULL
            WHEN 'vector_dimension' THEN len(embedding) <> 64
            ELSE len(list_filter(embedding, lambda x: isfinite(x))) < len(embedding)
        END AND present AS broken
    FROM (VALUES ('passages'), ('passage_changes')) sources(source)
    CROSS JOIN unnest(['key_present', 'text_present', 'vector_present', 'vector_dimension', 'vector_finite']) rules(rule)
    LEFT JOIN audited USING (source)
)
SELECT source, rule, count(*) FILTER (present) AS checked, count(*) FILTER (broken) AS violations,
    min(id) FILTER (broken) AS first_id, violations = 0 AS passed
FROM checks GROUP BY source, rule
