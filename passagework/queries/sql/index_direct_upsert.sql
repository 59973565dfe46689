WITH writes AS (
    SELECT id, NULL::BIGINT AS commit_version, 'insert' AS change_type, pdf_name, dept, content, embedding FROM passages
    UNION ALL
    SELECT id, commit_version, change_type, pdf_name, dept, content, embedding FROM passage_changes
)
SELECT id, commit_version, pdf_name, dept, content, embedding FROM writes
WHERE change_type = 'delete' OR (len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY commit_version DESC NULLS LAST) = 1 AND change_type <> 'delete'
